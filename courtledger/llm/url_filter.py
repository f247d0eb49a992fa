"""Allow or block pages by host and path, using a Bloom filter cascade instead of a join.

Each URL is expanded into one lookup key per rule that could match it, made up of a verdict, a host
suffix and a path prefix. The cascade is exact over the lookup keys of all input pages.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.llm.arrays import make_list_array, offsets_to_parent_indices, unnest
from courtledger.llm.bloom import FilterCascade, build_cascade
from courtledger.llm.frames import reduce_over_blocks, with_outputs
from courtledger.llm.texts import chunked_udf

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_SHAPES_SCHEMA = "array<struct<verdict: string, labels: int, length: int>>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_col: str = "url",
    default: str = ALLOW,
    rules_per_cascade: int = 4_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` (``default`` if none).

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. The longest rule wins; ties go to the
    longer host, then to the blocking rule. Host matching is ASCII case-insensitive. Only cascades
    are broadcast, each covering at most about ``rules_per_cascade`` rules.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. Duplicate
    pages get the same verdict. A rule with a null path covers its whole host. Rules with a missing
    host, an unknown verdict or a path that does not start with a slash are ignored. URLs are never
    truncated, and empty input returns no rows. Existing columns with the output names are
    overwritten; all others are preserved.
    """

    def apply_rule_block(df: DataFrame, block: DataFrame) -> DataFrame:
        keys = _build_lookup_keys(block)
        cascade = build_cascade(
            block.select(
                _key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")
            ),
            df.select(F.explode(keys).alias("key")),
        )
        cascade_bc = df.sparkSession.sparkContext.broadcast(cascade)
        match_udf = chunked_udf(
            lambda keys: _filter_member_keys(keys, cascade_bc.value),
            "array<string>",
            1 << 17,
        )
        return with_outputs(df, match_udf(keys), _best_rule_columns)

    url = F.coalesce(url_col, F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(None).cast("string"),
        }
    )
    classified = reduce_over_blocks(
        parsed, _normalize_rules(rules), F.lit(1), rules_per_cascade, apply_rule_block
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _lower_ascii(F.col("host")).alias("host"),
            F.expr("nvl(path, '') path"),
            "verdict",
        )
        .filter("host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
        .distinct()
    )


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build a page's keys, one per distinct (verdict, host label count, path length) in ``rules``."""
    shape = F.struct(
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    )
    shapes = F.from_json(
        F.lit(rules.select(F.to_json(F.collect_set(shape))).first()[0]),
        _RULE_SHAPES_SCHEMA,
    )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _key(
            shape["verdict"], host_suffix, F.substring("path", 1, shape["length"])
        )

    return F.transform(shapes, build_key)


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _best_rule_columns(listed: Column) -> dict[str, Column]:
    candidates = F.array_compact(
        F.array_append(listed, F.concat("verdict", F.lit(" "), "rule"))
    )
    best = F.array_max(F.transform(candidates, _precedence))
    return {"rule": best["rule"], "verdict": best["verdict"]}


def _precedence(key: Column) -> Column:
    rule = F.substr(key, F.instr(key, " ") + 1)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        F.substring_index(key, " ", 1).alias("verdict"),
        rule.alias("rule"),
    )


def _filter_member_keys(
    key_lists: pa.ListArray, cascade: FilterCascade
) -> pa.ListArray:
    keys, offsets = unnest(key_lists)
    encoded = keys.dictionary_encode()
    is_member = cascade.contains(encoded.dictionary)[encoded.indices.to_numpy()]
    return make_list_array(
        keys.filter(is_member),
        offsets_to_parent_indices(offsets)[is_member],
        len(key_lists),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
