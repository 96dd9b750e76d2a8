"""Synthetic pages whose tags and class names do not distinguish the main content from boilerplate."""

import random

from tests.llm.samples import generate_text, words

# HTML layout templates. Each placeholder is one section of the page.
PAGE_LAYOUTS = {
    "columns": "{notice}{menu}<div><div>{headline}{body}</div>{side}</div>{foot}",
    "side_first": "{menu}<div>{side}<div>{headline}{body}</div></div>{foot}{notice}",
    "table": "<table><tr><td colspan=2>{menu}<tr><td>{side}<td>{headline}{body}<tr><td colspan=2>{foot}</table>",
    "headline_apart": "{menu}<div><div>{headline}</div><div>{body}</div></div>{side}{foot}",
    "chunks": '{menu}<div>{headline}<div class="q7">{opening}</div>{side}<div class="q7">{ending}</div></div>{foot}',
    "sections": "{menu}<div>{headline}<section>{opening}</section><section>{ending}</section></div>{side}{foot}",
    "nested": "{menu}<div>{headline}<div><div>{opening}</div><div><div>{ending}</div></div></div></div>{side}{foot}",
    "discussed": "{menu}<div><div>{headline}{body}</div><div>{comments}</div></div>{foot}",
    "discussed_inside": "{menu}<article>{headline}{body}{comments}</article>{foot}",
    "wrapped": "{menu}<main>{notice}<article>{headline}{body}</article>{side}</main>{foot}",
}


def generate_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page from one of the `PAGE_LAYOUTS` and return its HTML and main text."""
    rng = random.Random(f"{layout}{seed}")

    def generate_sentence(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def generate_links() -> str:
        items = "".join(
            f'<li><a href="/{word}">{word}</a></li>' for word in words(rng.random(), 4)
        )
        return f"<ul>{items}</ul>"

    title = generate_sentence(3, 9)[:-1]
    lines = [generate_sentence(15, 90) for _ in range(rng.randint(4, 9))]
    paragraphs = [f"<p>{line}</p>" for line in lines]
    comments = [
        f"<div><div>{generate_sentence(1, 2)}</div><p>{generate_sentence(10, 120)}</div>"
        for _ in range(rng.randint(2, 12))
    ]
    html = PAGE_LAYOUTS[layout].format(
        headline=f"<h1>{title}</h1>",
        body="".join(paragraphs),
        opening="".join(paragraphs[:2]),
        ending="".join(paragraphs[2:]),
        menu=f"<div>{generate_links()}</div>",
        notice=f"<div>{generate_sentence(10, 30)}</div>",
        side=f"<div><h3>{generate_sentence(1, 3)[:-1]}</h3><p>{generate_sentence(15, 50)}</p>{generate_links()}</div>",
        comments=f"<h3>{len(comments)} Comments</h3>{''.join(comments)}",
        foot=f"<div><p>{generate_sentence(8, 25)}</p>{generate_links()}</div>",
    )
    return f"<html><body>{html}</body></html>", "\n".join([title, *lines])
