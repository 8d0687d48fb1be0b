"""Replace PII in a corpus with surrogates. Only documents that contain PII are materialized and shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tapledger.errors import BadArgument
from tapledger.llm.columns import (
    let,
    find_matches,
    make_struct,
    unique_column_name,
    text_or_empty,
)
from tapledger.llm.pii.detection import (
    ENTITY_PATTERN,
    ENTITY_OR_NAME_PATTERN,
    has_entity,
    names_in,
    parse_mention,
)
from tapledger.llm.pii.lexicon import UNKNOWN
from tapledger.llm.pii.surrogates import assign_surrogates, format_surrogate
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    materialize_with_cleanup,
)

_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def _split_mentions(text: Column) -> Column:
    """Extract person ``names`` and split the text into alternating ``gaps`` and candidate ``mentions``."""

    def split_on(pattern: str, names: Column) -> Column:
        return make_struct(
            names=names, gaps=split(text, pattern), mentions=find_matches(text, pattern)
        )

    return let(
        flatten(
            transform(array_distinct(find_matches(text, ENTITY_PATTERN)), names_in)
        ),
        lambda names: when(
            size(names) > 0, split_on(ENTITY_OR_NAME_PATTERN, names)
        ).otherwise(split_on(ENTITY_PATTERN, names)),
    )


def _resolve_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per candidate mention. A single word gets a kind only if detected as a name in that document."""
    detected_names = (
        split_docs.select("serial", inline("parts.names"))
        .groupBy("serial", "value")
        .agg(F.min(struct("gender", "kind")).alias("name"))
    )
    mentions = split_docs.select(
        "serial", posexplode("parts.mentions").alias("position", "mention")
    )
    return (
        mentions.select(
            "serial", "position", inline(array(parse_mention(col("mention"))))
        )
        .join(detected_names, ["serial", "value"], "left")
        .withColumns(
            {
                "kind": coalesce("kind", "name.kind"),
                "gender": nullif("name.gender", lit(UNKNOWN)),
            }
        )
        .drop("name")
    )


def _distinct_entities(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions to one row per entity. Gender is unknown if it is missing or the mentions conflict."""
    gender = when(F.min("gender") == F.max("gender"), F.min("gender")).otherwise(
        UNKNOWN
    )
    return (
        mentions.dropna(subset="kind")
        .groupBy("kind", "value")
        .agg(gender.alias("gender"))
    )


def _replace_pii(docs: DataFrame, key: str) -> DataFrame:
    split_docs = materialize(
        docs.select(
            monotonically_increasing_id().alias("serial"),
            struct("*").withField("text", lit("")).alias("row"),
            _split_mentions(text_or_empty()).alias("parts"),
        )
    )
    mentions = materialize(_resolve_mentions(split_docs))
    surrogates = assign_surrogates(materialize(_distinct_entities(mentions)), key)

    kind, raw_value = col("kind"), col("written")
    replacement = when(kind.isNull(), raw_value).otherwise(
        format_surrogate(kind, raw_value, col("surrogate"))
    )
    edits = (
        mentions.join(prepare_lookup(surrogates), ["kind", "value"], "left")
        .groupBy("serial")
        .agg(
            sort_array(
                collect_list(
                    struct("position", "kind", "cue", replacement.alias("new"))
                )
            ).alias("edits")
        )
    )
    segments = zip_with(
        "parts.gaps",
        "edits",
        lambda gap, edit: concat_ws("", gap, edit["cue"], edit["new"]),
    )
    pii_edits = F.filter("edits", lambda edit: edit["kind"].isNotNull())
    result = make_struct(
        text=concat_ws("", segments),
        replacements=transform(
            pii_edits,
            lambda edit: make_struct(kind=edit["kind"], surrogate=edit["new"]),
        ),
    )
    temp_col = unique_column_name(docs, "outcome")
    unpacked = split_docs.join(edits, "serial").select("row.*", result.alias(temp_col))
    return unpacked.withColumns(
        {field: col(temp_col)[field] for field in ("text", "replacements")}
    ).drop(temp_col)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``replacements`` column listing each kind and surrogate in text order.

    Detects email and IP addresses; phone, card, bank account and national id numbers; credentials;
    and people referred to by full name or with a title. Surrogates preserve the entity's type,
    script and, for names, gender. Each mention keeps its separators and case, phone and account
    numbers keep their country, and cards keep their network. Check digits are valid, and email
    addresses with the same host get the same surrogate host.

    Across the corpus, all variants of an entity map to one surrogate, distinct entities get distinct
    surrogates, and no surrogate equals a real value. A standalone first or last name is replaced in
    documents that also give the person's full or titled name. Surrogates are deterministic for a given
    ``key``, except where a collision is resolved differently. Anyone with the key or the query plan
    can test guesses of the real values. The table of real values is deleted before the function returns.

    Returns one row per input row. Ids are not used, so they may be null or duplicated. Texts without
    PII, including null and empty ones, are unchanged, and long texts are scanned in full. Empty
    input gives empty output. An existing ``replacements`` column is overwritten.
    """
    if not key:
        raise BadArgument("the key must not be empty")
    has_pii = has_entity(text_or_empty())
    rewritten = materialize_with_cleanup(
        docs.sparkSession, lambda: _replace_pii(docs.filter(has_pii), key)
    )
    return (
        docs.filter(~has_pii)
        .withColumn("replacements", array().cast(_REPLACEMENTS_TYPE))
        .union(rewritten)
    )
