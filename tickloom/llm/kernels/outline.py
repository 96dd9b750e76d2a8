"""Detect the article body and reader comments from page structure when the markup identifies neither."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|\d+ (?:repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_DECAY = 0.6
_HEADLINE_BONUS = 3
_SIDEBAR_RATIO = 1 / 3
# Maximum distance in blocks from the headline to the body below it, allowing for a byline and a date.
_MAX_HEADLINE_DISTANCE = 3


@dataclass(eq=False, slots=True)
class Box:
    """A block element in the DOM tree, spanning the page's blocks from `start` to `stop` (exclusive)."""

    tag: str = "body"
    classes: str = ""
    parent: "Box | None" = None
    start: int = 0
    stop: int = 0

    @property
    def span(self) -> range:
        """The indices of the blocks in this element."""
        return range(self.start, self.stop)


def in_comment_section(boxes: Sequence[Box], texts: Sequence[str]) -> list[bool]:
    """Flag blocks from a comment heading to the end of its container or the next heading of equal or higher rank."""
    flags, heading_tag, section_end = [], "", 0
    for i, (box, text) in enumerate(zip(boxes, texts, strict=True)):
        if (
            box.tag == "h1"
            or box.tag in _SUBHEADING_TAGS
            and (i >= section_end or box.tag <= heading_tag)
        ):
            is_comment_heading = box.tag != "h1" and _COMMENT_HEADING_PATTERN.fullmatch(
                text
            )
            heading_tag = box.tag
            section_end = _find_container(box).stop if is_comment_heading else 0
        flags.append(i < section_end)
    return flags


def in_body(boxes: Sequence[Box], prose_scores: Sequence[float]) -> list[bool]:
    """Flag article body blocks: the highest-scoring container, its siblings of the same class, and its headline.

    Sidebars in that container are excluded. These are children with a small share of its prose in which most blocks
    score zero. Ties go to the first container encountered.
    """
    if not boxes:
        return []
    headline_indices = [
        i for i, box in enumerate(boxes) if box.tag == "h1" and prose_scores[i]
    ]
    scores = _score_containers(
        [_find_container(box) for box in boxes], prose_scores, headline_indices
    )
    best = max(scores, key=scores.get)
    body_boxes = [
        box
        for box in scores
        if box.parent is best.parent and box.classes == best.classes != ""
    ] or [best]
    body_indices = {i for box in body_boxes for i in box.span}

    body_start = min(body_indices)
    total_score = sum(prose_scores[i] for i in body_indices)
    if body_indices.isdisjoint(headline_indices):
        body_indices.update(
            [
                i
                for i in headline_indices
                if 0 < body_start - i <= _MAX_HEADLINE_DISTANCE
            ][-1:]
        )
    for child in (box for box in scores if box.parent is best):
        child_scores = prose_scores[child.start : child.stop]
        if (
            2 * child_scores.count(0) > len(child_scores)
            and sum(child_scores) < _SIDEBAR_RATIO * total_score
        ):
            body_indices.difference_update(child.span)
    return [i in body_indices for i in range(len(boxes))]


def _score_containers(
    containers: Sequence[Box],
    prose_scores: Sequence[float],
    headline_indices: Sequence[int],
) -> dict[Box, float]:
    """Score each container as a candidate for the article body. `containers` holds the container of each block.

    A block contributes its full score to its own container and a decayed score to each larger ancestor, so a wrapper
    wins only if the prose is spread across its children. A headline's container gets a bonus.
    """
    scores = Counter()
    for container, score in zip(containers, prose_scores, strict=True):
        scores[container] += score
    for box in _order_bottom_up(containers):
        if box.parent:
            scores[box.parent] += scores[box] * (
                1 if box.span == box.parent.span else _DECAY
            )
    for container in {containers[i] for i in headline_indices}:
        scores[container] *= _HEADLINE_BONUS
    return scores


def _order_bottom_up(boxes: Sequence[Box]) -> list[Box]:
    """Return the boxes and their ancestors, deduplicated, with children before parents."""
    top_down = {}
    for box in boxes:
        unvisited = []
        while box and box not in top_down:
            unvisited.append(box)
            box = box.parent
        top_down |= dict.fromkeys(reversed(unvisited))
    return list(reversed(top_down))


def _find_container(box: Box) -> Box:
    """Return the nearest ancestor, or the box itself, that contains multiple blocks. Falls back to the root."""
    while box.parent and len(box.span) <= 1:
        box = box.parent
    return box
