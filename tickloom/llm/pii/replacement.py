"""Pseudonymize a corpus using a one-to-one mapping from PII entities to surrogates.

Mentions are deduplicated into entities before surrogates are generated. Each attempt generates a candidate for every
unassigned entity. A candidate is rejected if it occurs in the corpus, is already assigned, or collides with the
candidate of an entity that sorts earlier. Surrogates are then joined back to the mentions and grouped by document.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.columns import PassthroughColumns
from tickloom.llm.pii import detection
from tickloom.llm.pii.surrogates import propose_surrogates
from tickloom.plans.frames import evaluate_once
from tickloom.plans.scratch import Store, materialize, scratch_tables
from tickloom.settings import shuffle_partitions

MAX_ATTEMPTS = 64


def _explode_mentions(doc_mentions: DataFrame) -> DataFrame:
    """Return one row per mention with its index (`place`), prefix (`head`), `body`, `kind` and canonical `value`."""
    mention, kind = col("mention"), col("kind")
    df = doc_mentions.select(
        "document", posexplode("mentions").alias("place", "mention")
    )
    df = df.withColumn("kind", detection.classify_mention(mention)).withColumn(
        "head", detection.extract_prefix(mention, kind)
    )
    df = df.withColumn("body", substr(mention, length("head") + 1))
    return df.withColumn("value", detection.canonicalize(col("body"), kind)).drop(
        "mention"
    )


def _assign_surrogates(entities: DataFrame, key: str, store: Store) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair, retrying on collisions."""
    # Given names are permuted among themselves, so they cannot collide and need not be reserved.
    reserved_dfs = [
        entities.where(col("kind") != detection.GIVEN_NAME).withColumn(
            "surrogate", col("value")
        )
    ]
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        col("value").asc_nulls_first()
    )
    for attempt in range(MAX_ATTEMPTS):
        reserved = reduce(DataFrame.unionByName, reserved_dfs).withColumn(
            "value", lit(None).cast("string")
        )
        candidates = propose_surrogates(entities, key, attempt).unionByName(reserved)
        ranked = store(
            candidates.withColumn(
                "granted", row_number().over(collision_window) == 1
            ).dropna(subset="value")
        )
        reserved_dfs.append(ranked.where("granted").drop("granted"))
        entities = ranked.where("NOT granted").select("kind", "value")
        if entities.isEmpty():
            return reduce(DataFrame.unionByName, reserved_dfs[1:])
    raise RuntimeError(
        f"the corpus leaves no free surrogates of the kind {entities.first().kind}"
    )


def _build_replacements(mentions: DataFrame, key: str, store: Store) -> DataFrame:
    """Collect each document's `surrogates` in order. The join is salted to avoid skew from frequent entities."""
    salted = mentions.withColumn(
        "salt", pmod(xxhash64("document"), shuffle_partitions(mentions.sparkSession))
    )
    join_keys = store(salted.select("kind", "value", "salt").distinct())
    lookup = join_keys.join(
        _assign_surrogates(join_keys.drop("salt").distinct(), key, store),
        ["kind", "value"],
    )
    text = concat(
        "head", detection.restore_format(col("body"), col("kind"), col("surrogate"))
    )
    entries = sort_array(collect_list(struct("place", "kind", text.alias("text"))))
    surrogates = transform(entries, lambda entry: entry.dropFields("place")).alias(
        "surrogates"
    )
    return (
        salted.join(lookup, ["kind", "value", "salt"])
        .groupBy("document")
        .agg(surrogates)
    )


def replace_personal_data(
    docs: DataFrame,
    key: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    report_col: str | None = None,
) -> DataFrame:
    """Replace names, street, email and IP addresses, phone, card, account and social security numbers, and secrets.

    Surrogates preserve the original's kind, script, format, gender (for names) and checksum validity. An entity maps
    to the same surrogate in every document, regardless of punctuation. Parts of a person's name are also replaced
    where they appear alone in the same document. Distinct entities get distinct surrogates that never match a value
    detected in the corpus, except for given names, which are permuted among themselves. Output is deterministic for a
    given key and input. Anyone with `key`, which is visible in query plans, can verify guesses of the original values.

    If `report_col` is set, that column is added with the `kind` and `text` of each surrogate. Null texts stay null, and
    texts without mentions are unchanged regardless of length. All rows and other columns are preserved, including
    duplicate rows and rows with a null id. Empty input produces an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    # The id spreads duplicate texts across partitions, and the digest distinguishes rows that share an id.
    doc_key = struct(
        xxhash64(docs[id_col]).alias("id"), xxhash64(docs[text_col]).alias("digest")
    )
    passthrough = PassthroughColumns(docs, document=doc_key)
    text = passthrough.column(text_col)
    names = col("names")

    with scratch_tables(docs.sparkSession, "surrogates") as store:
        scanned = passthrough.rows.withColumn(
            "names", evaluate_once(detection.extract_name_words(text))
        )
        scanned = scanned.withColumn(
            "mentions", evaluate_once(detection.extract_mentions(text, names))
        )
        doc_mentions = store(
            scanned.select("document", "names", "mentions")
            .where(size("mentions") > 0)
            .distinct()
        )
        replacements = materialize(
            doc_mentions.drop("mentions").join(
                _build_replacements(_explode_mentions(doc_mentions), key, store),
                "document",
            )
        )

    surrogates = col("surrogates")
    segments = split(text, detection.mention_pattern(names), -1)
    rewritten = when(surrogates.isNull(), text).otherwise(
        detection.interleave(segments, surrogates.text)
    )
    report = {report_col: coalesce(surrogates, array())} if report_col else {}
    return passthrough.restore(
        passthrough.rows.join(replacements, "document", "left"),
        **{text_col: rewritten},
        **report,
    )
