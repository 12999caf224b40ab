"""Deduplication of repeated runs of lines, using winnowing over line hashes.

A run qualifies if it has ``min_lines`` lines or ``min_words`` words, so a repeated paragraph is
removed even if it is a single line. The minimum line hash in the shortest qualifying window from
each line is a fingerprint, so two occurrences of a run always share one (Schleimer, Wilkerson and
Aiken, "Winnowing"). Anchors with a repeated fingerprint are extended in both directions to full
windows, and each is matched to the earliest window with the same content. Overlapping matches
merge into runs of any length, and the cost is linear in a passage's occurrences, not quadratic.

Lines are trimmed before comparison. Blank lines are ignored when matching, and removed if they
fall inside a match. Occurrences are ordered by id and then by line, including within a document.

Edge cases: a null text stays null. Every row is returned: null ids sort first, rows that share an
id are ordered by text hash, and fully duplicate rows count as one occurrence, so they get the same
result. Other columns are passed through, and empty input gives an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.functions.columns import let
from tillworks.llm.frames import (
    broadcast_if_small,
    aggregate_by_key,
    row_key,
    scratch_steps,
    unique_column_name,
)
from tillworks.sources.workspace import materialize

_WHITESPACE = " \t\v\f\r"


@dataclass(frozen=True)
class _MinRunLength:
    """Line and word count thresholds for removing a run. Meeting either one is sufficient."""

    lines: int
    words: int

    def is_met_by(self, run: Column) -> Column:
        n_words = aggregate(run["words"], lit(0), lambda acc, x: acc + x)
        return (size(run) >= self.lines) | (n_words >= self.words)

    def window_from(self, lines: Column, start: Column) -> Column:
        """Return the shortest qualifying run from ``start``, or null if too few lines remain."""
        lengths = sequence(lit(1), lit(self.lines))
        valid_lengths = F.filter(
            lengths, lambda n: self.is_met_by(F.slice(lines, start, n))
        )
        return F.slice(lines, start, get(valid_lengths, 0))


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the ``row`` key and duplicate ``runs`` of each document that repeats earlier lines.

    Each run holds its zero-based ``first`` and ``last`` line numbers.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word")
    min_run = _MinRunLength(min_lines, min_words)
    with scratch_steps(docs.sparkSession) as persist:
        anchors = materialize(_fingerprints(docs, min_run))
        repeated = aggregate_by_key(
            anchors, "fingerprint", count("*").alias("n")
        ).filter("n > 1")
        windows = materialize(
            _extend_anchors(anchors.join(repeated, "fingerprint", "semi"), min_run)
        )
        position = struct("row", "first")
        earliest = aggregate_by_key(
            windows, "content", F.min(position).alias("earliest")
        )
        duplicates = windows.join(earliest, "content").filter(
            position != col("earliest")
        )
        line_numbers = array_distinct(flatten(collect_set(sequence("first", "last"))))
        return persist(
            duplicates.groupBy("row").agg(
                let(sort_array(line_numbers), _group_into_runs).alias("runs")
            )
        )


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove previously seen runs from each text and list them in ``removed_runs``."""
    key_col = unique_column_name(docs, "row")
    runs_col = unique_column_name(docs, "runs")

    def remove_runs(lines: Column) -> Column:
        removed = flatten(
            transform(runs_col, lambda run: sequence(run["first"], run["last"]))
        )
        retained = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(retained, lambda line_no: lines[line_no]), "\n")

    deduped = when(isnotnull(runs_col), let(split("text", "\n"), remove_runs))
    output_cols = {
        "text": coalesce(deduped, "text"),
        "removed_runs": coalesce(runs_col, array()),
    }
    runs = find_repeated_runs(docs, min_lines, min_words).toDF(key_col, runs_col)
    runs = broadcast_if_small(
        runs, runs.agg(zeroifnull(F.sum(size(runs_col)))).first()[0]
    )
    return (
        docs.join(runs, row_key() == col(key_col), "left")
        .withColumns(output_cols)
        .drop(key_col, runs_col)
    )


def _fingerprints(docs: DataFrame, min_run: _MinRunLength) -> DataFrame:
    """Return ``row, fingerprint, around``: each window's minimum hash and its context lines."""

    def hash_line(line: Column, line_no: Column) -> Column:
        trimmed = btrim(line, lit(_WHITESPACE))
        n_words = regexp_count(line, lit(f"[^{_WHITESPACE}]+")).alias("words")
        hashed = struct(xxhash64(trimmed).alias("hash"), line_no.alias("no"), n_words)
        return when(trimmed != "", hashed)

    def select_anchors(lines: Column) -> Column:
        def window_argmin(_: Column, idx: Column) -> Column:
            window = min_run.window_from(lines, idx + 1)
            return idx + let(window, lambda x: array_position(x, array_min(x))).cast(
                "int"
            )

        def build_anchor(pos: Column) -> Column:
            start = greatest(pos - min_run.lines + 1, lit(1))
            context = F.slice(lines, start, pos + min_run.lines - start).alias("around")
            return struct(element_at(lines, pos)["hash"].alias("fingerprint"), context)

        min_positions = array_compact(transform(lines, window_argmin))
        return transform(array_distinct(min_positions), build_anchor)

    lines = array_compact(transform(split("text", "\n"), hash_line))
    return docs.select(row_key().alias("row"), inline(let(lines, select_anchors)))


def _extend_anchors(anchors: DataFrame, min_run: _MinRunLength) -> DataFrame:
    """Expand each anchor into qualifying runs of at most ``min_run.lines`` lines.

    A run is kept only if the window at its start has the anchor's fingerprint as its minimum hash.
    """
    context = col("around")
    start = col("start")
    run = col("run")
    max_length = least(lit(min_run.lines), size(context) - start + 1)
    return (
        anchors.withColumn("start", explode(sequence(lit(1), size(context))))
        .filter(
            array_min(min_run.window_from(context, start))["hash"] == col("fingerprint")
        )
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .withColumn("run", F.slice(context, start, col("length")))
        .filter(min_run.is_met_by(run))
        .select(
            "row",
            run["hash"].alias("content"),
            run[0]["no"].alias("first"),
            element_at(run, -1)["no"].alias("last"),
        )
    )


def _group_into_runs(numbers: Column) -> Column:
    def find_bounds(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~get(numbers, i + step).eqNullSafe(n + step)
        )

    return zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda a, b: struct(a.alias("first"), b.alias("last")),
    )
