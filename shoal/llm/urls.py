"""Apply URL allowlists and blocklists with a sort-merge range join.

Reversing the host turns `example.org/es/` into the key `org.example#/es/`, so a rule matches one contiguous
interval: all keys with that prefix. A URL has one such probe key for each of its parent domains. Rules and
URLs are range-partitioned on the same boundaries and sorted together. A single scan of each partition tracks
the open rules on a stack, with the innermost on top. Neither side is broadcast or held in memory.
"""

from bisect import bisect_left
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, isnull, lit, sequence

from shoal.errors import DataError
from shoal.functions.sql import aliased_columns, quote
from shoal.llm.expressions import sanitize_text
from shoal.llm.key_ranges import MAX_BOUNDARY_BYTES, KeyRanges
from shoal.operators.joins import join_null_safe
from shoal.operators.staging import Sized, materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_REVERSED_HOST_LABELS = "reverse(split(host, '[.]'))"
_KEY = f"binary(concat(array_join(slice({_REVERSED_HOST_LABELS}, 1, depth), '.'), '#', path))"

# Partition on a salted key prefix to avoid skew: duplicates of one URL can spread over several ranges.
_KEY_PREFIX = f"substring(key, 1, {MAX_BOUNDARY_BYTES - 16})"
_SALTED_KEY = f"concat({_KEY_PREFIX}, X'00', unhex(hex(xxhash64(id))))"

_RULE_TYPE = pa.struct(
    [("depth", pa.int32()), ("verdict", pa.string()), ("text", pa.string())]
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page with its id, `host`, `path`, best matching `rule`, and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path follows up to
    `?` or `#`. Both are empty if the URL is null or has no `://`. `rules` has `host`, `path` and `verdict`
    (`allow` or `block`). A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, then the one with more host labels, then `block`. If no rule matches,
    `rule` is null and the verdict is `default`.

    A null or empty rule host matches every host, and a null rule path matches every path. Rules are deduplicated.
    Duplicate pages and pages with null ids are preserved, other columns are ignored, and either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    intervals = _rule_intervals(rules)
    host, path = (
        f"regexp_extract({sanitize_text(url_column)}, {_HOST_AND_PATH_PATTERN}, {group})"
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        *aliased_columns(id=quote(id_column), host=_ascii_lower(host), path=path)
    )
    parsed_urls = parsed_urls.selectExpr("*", "xxhash64(host, path) AS address")

    # Only generate keys for parent domains with the same number of labels as some rule's host.
    depths = sorted(intervals.totals["depths"])
    probes = parsed_urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
    probes = probes.filter(f"depth <= size({_REVERSED_HOST_LABELS})").selectExpr(
        f"{_KEY} AS key", "id", "address"
    )
    ranges = KeyRanges.of(probes, _SALTED_KEY, pages.count() * len(depths))

    overlapping_ranges = sequence(
        ranges.number(_KEY_PREFIX), ranges.number(f"concat({_KEY_PREFIX}, X'FF')")
    )
    merged = probes.withColumn("range", ranges.number(_SALTED_KEY)).unionByName(
        intervals.frame.withColumn("range", explode(overlapping_ranges)),
        allowMissingColumns=True,
    )
    merged = merged.repartitionById(len(ranges), "range").sortWithinPartitions(
        "key", isnull("rule"), "rule.verdict"
    )
    matches = merged.mapInArrow(
        _match_innermost_rules, merged.select("id", "address", "rule").schema
    )

    best_matches = matches.groupBy("id", "address").agg(
        *aliased_columns(rule="max_by(rule, struct(length(rule.text), rule))")
    )
    return join_null_safe(
        parsed_urls, best_matches, ["id", "address"], "left"
    ).selectExpr(
        f"id AS {quote(id_column)}",
        "host",
        "path",
        "rule.text AS rule",
        f"coalesce(rule.verdict, '{default}') AS verdict",
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _rule_intervals(rules: DataFrame) -> Sized:
    """Deduplicate and validate the rules, returning each `rule` with the start `key` of its interval."""
    rules = rules.select(
        *aliased_columns(
            host=_ascii_lower(sanitize_text("host")),
            path=sanitize_text("path"),
            verdict=sanitize_text("verdict"),
        )
    )
    rules = rules.distinct().selectExpr(
        "*", f"if(host = '', 0, size({_REVERSED_HOST_LABELS})) AS depth"
    )
    intervals = materialize(
        rules.selectExpr(
            f"{_KEY} AS key",
            "struct(depth, verdict, concat(host, path) AS text) AS rule",
        ),
        depths="collect_set(rule.depth)",
        unknown=f"max(if(rule.verdict IN {VERDICTS}, null, rule.verdict))",
    )
    if intervals.totals["unknown"] is not None:
        raise DataError(
            f"A rule has the verdict {intervals.totals['unknown']!r}, not one of {VERDICTS}"
        )
    return intervals


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe in a sorted partition to its innermost open rule, dropping unmatched probes."""
    open_rules: list[tuple[bytes, dict | None]] = [(b"", None)]
    for batch in batches:
        keys = batch["key"].to_pylist()
        rule_indices = np.flatnonzero(batch["rule"].is_valid()).tolist()
        run_rules, run_lengths, cursor = [], [], 0
        for stop, rule in zip(
            [*rule_indices, len(keys)],
            [*batch["rule"].drop_null().to_pylist(), None],
            strict=True,
        ):
            while cursor < stop:
                _close_rules_before(keys[cursor], open_rules)
                prefix, innermost_rule = open_rules[-1]
                # The byte 0xFF never occurs in UTF-8, so this is an upper bound for keys that start with `prefix`.
                run_end = bisect_left(keys, prefix + b"\xff", cursor, stop)
                run_rules.append(innermost_rule)
                run_lengths.append(run_end - cursor)
                cursor = run_end
            if rule is not None:
                _close_rules_before(keys[stop], open_rules)
                open_rules.append((keys[stop], rule))
                cursor = stop + 1
        if run_rules:
            matched_rules = pa.array(run_rules, _RULE_TYPE).take(
                np.repeat(np.arange(len(run_rules)), run_lengths)
            )
            probes = batch.select(["id", "address"]).filter(batch["rule"].is_null())
            yield probes.append_column("rule", matched_rules).filter(
                matched_rules.is_valid()
            )


def _close_rules_before(
    key: bytes, open_rules: list[tuple[bytes, dict | None]]
) -> None:
    while not key.startswith(open_rules[-1][0]):
        open_rules.pop()
