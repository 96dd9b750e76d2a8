"""Extracting the main text of web pages with a conditional random field over their DOM leaf blocks.

The field is trained on a bounded sample of pages whose main text is known. Lacking such labels, `label_by_markup` takes
them from the pages that mark up their own article. Every training page is shown three ways: as it is; without its
markup, so that the field can read pages that have none by their shape and wording; and jumbled, so that clear markup
outweighs a block's wording and neighbours, as it must for a long reader comment or an advert in mid-article. Extraction
needs no shuffle.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tickloom.llm.columns import bounded_sample, make_chunked_udf, text_bytes
from tickloom.llm.kernels import dom
from tickloom.llm.kernels.chain import LinearChainCRF
from tickloom.plans.scratch import materialize

MAX_PAGES = 256
BLOCKS_PER_SEQUENCE = 32
SEQUENCES_PER_PAGE = 8

# What HTML's own semantics suggest before any page has been seen. Training starts here.
DEFAULT_CRF = LinearChainCRF(
    {
        f"zone:{dom.CONTENT}": 6.0,
        f"zone:{dom.FURNITURE}": -6.0,
        f"zone:{dom.OUTSIDE}": -6.0,
        f"zone:{dom.UNMARKED}": 0.5,
        "body:True": 1.0,
        "body:False": -5.0,
        "links:2": -1.0,
        "links:3": -2.0,
    }
)

_ARTICLE_TAG_PATTERN = r"(?i)<(?:article|main)[\s>]"
_SEQUENCE_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def label_by_markup(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """The pages that have an article or main element, with the text that their markup puts there as `main_text`."""

    def marked_text(chunk: pa.Array) -> pa.Array:
        parsed = map(dom.leaf_blocks, chunk.to_pylist())
        texts = (
            "\n".join(
                block.text for block in blocks if block.element.zone == dom.CONTENT
            )
            for blocks in parsed
        )
        return pa.array(texts, pa.string())

    marked = pages.where(pages[html_col].rlike(_ARTICLE_TAG_PATTERN))
    return marked.withColumn(
        "main_text",
        make_chunked_udf(marked_text, "string")(text_bytes(pages[html_col])),
    )


def _label_blocks(blocks: list[dom.Block], main_text: bytes) -> list[bool]:
    """Which blocks are lines of the main text. Of equal blocks, those in the marked-up article are preferred."""
    lines = {
        " ".join(line.split())
        for line in main_text.decode(errors="replace").split("\n")
    }
    claimed = {block.text for block in blocks if block.element.zone == dom.CONTENT}
    return [
        text in lines and (element.zone == dom.CONTENT or text not in claimed)
        for text, _, element, _ in blocks
    ]


def _iter_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            blocks = dom.leaf_blocks(page["html"])
            labels = _label_blocks(blocks, page["main_text"])
            markup, wording = dom.markup_features(blocks), dom.text_features(blocks)
            shape = dom.zone_features(blocks, [dom.UNMARKED] * len(blocks))
            chance = random.Random(page["draw"])
            plain = range(len(blocks))
            jumbled = zip(
                chance.sample(plain, len(plain)),
                chance.sample(plain, len(plain)),
                strict=True,
            )
            views = (
                [(markup[block] + wording[block], labels[block]) for block in plain],
                [(shape[block] + wording[block], labels[block]) for block in plain],
                [
                    (markup[block] + wording[other], labels[block])
                    for block, other in jumbled
                ],
            )
            runs = (
                view[start : start + BLOCKS_PER_SEQUENCE]
                for view in views
                for start in plain[::BLOCKS_PER_SEQUENCE]
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_SEQUENCE_SCHEMA.names, zip(*run))) for run in runs],
                _SEQUENCE_SCHEMA,
            )


def _regularization_strength(feature: str) -> float:
    """Sites use plain tags in their own ways, so those weights are held close; zones mean the same everywhere."""
    return {"zone": 1e-6, "tag": 1e-1, "in": 1e-1}.get(feature.partition(":")[0], 3e-3)


def train(
    labelled: DataFrame,
    *,
    html_col: str = "html",
    label_col: str = "main_text",
    max_pages: int = MAX_PAGES,
) -> LinearChainCRF:
    """Fit the field on pages with their main text, one block to a line. Pages where either is null are ignored.

    At most `max_pages` distinct pages are used, chosen by a hash. Executors cut them into runs of blocks, and the
    features of at most eight times as many runs are collected. Without any page, the result is `UNTRAINED`.
    """
    pages = labelled.select(
        [labelled[name].cast("binary") for name in (html_col, label_col)]
    ).toDF("html", "main_text")
    sample = bounded_sample(pages.dropna(), struct("html", "main_text"), max_pages)
    runs = sample.mapInArrow(
        _iter_training_sequences, "features array<array<string>>, labels array<boolean>"
    )
    chosen = (
        runs.orderBy(xxhash64("features", "labels"))
        .limit(SEQUENCES_PER_PAGE * max_pages)
        .toArrow()
    )
    return DEFAULT_CRF.fitted(
        chosen["features"].to_pylist(),
        chosen["labels"].to_pylist(),
        _regularization_strength,
    )


def train_on_markup(
    pages: DataFrame, *, html_col: str = "html", max_pages: int = MAX_PAGES
) -> LinearChainCRF:
    """Fit the field on at most `max_pages` of the pages that mark up their article, labelled by that markup."""
    marked = pages.select(pages[html_col].alias("html")).where(
        col("html").rlike(_ARTICLE_TAG_PATTERN)
    )
    return train(
        materialize(label_by_markup(bounded_sample(marked, col("html"), max_pages))),
        max_pages=max_pages,
    )


def extract_main_text(
    pages: DataFrame, field: LinearChainCRF, *, html_col: str = "html"
) -> DataFrame:
    """Add `text`: the blocks of each whole page that the field labels as main text, in order, one to a line.

    References are decoded, and white space and line breaks inside a block become one space. Null, empty and textless
    pages give the empty string, broken markup is read leniently, and a tie drops the block. Every row is kept, repeats
    too, with all its columns but an earlier `text`.
    """

    def main_text(html: bytes) -> str:
        blocks = dom.leaf_blocks(html)
        features = zip(
            dom.markup_features(blocks), dom.text_features(blocks), strict=True
        )
        labels = field.decode([markup + wording for markup, wording in features])
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
        )

    def main_texts(chunk: pa.Array) -> pa.Array:
        return pa.array(map(main_text, chunk.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_chunked_udf(main_texts, "string")(text_bytes(pages[html_col]))
    )
