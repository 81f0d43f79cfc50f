"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shopstream.llm.tasks import as_text, quoted
from shopstream.operators.joins import join_group_aggregates
from shopstream.scratch import materialize

_PADDING = " \t\r\x0b\x0c"
_OUTPUT_COLUMNS = ("n_lines", "n_dropped")


def drop_boilerplate_lines(
    pages: DataFrame,
    host: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    copies_once: bool = False,
) -> DataFrame:
    """Remove from `text` each line that more than `max_ratio` of its host's pages have, and `min_pages` at least.

    Every page is returned with its other columns, plus `n_lines` and `n_dropped`, which replace columns of
    those names. Lines end at line feeds and are compared without outer white space. Blank lines always stay,
    and a line counts once per page. Null hosts form one host, and repeated rows are separate pages. A null text
    stays null and has no lines, but counts as a page. A page that loses every line keeps an empty text. Pages of
    any length are read whole, and an empty table stays empty.

    Every line of a page that a host has many copies of is frequent there, so all copies would end up empty. Where
    duplicates are removed only later, set `copies_once`: a host's pages with the same lines then count as one.

    Only hashes of lines are shuffled. A host has fewer boilerplate lines than its average page has lines divided
    by `max_ratio`, however many pages it has, so they travel to its pages as one array. That join is a
    broadcast within the session's limit, and beyond it large hosts are salted.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    names = [name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS]
    split = pages.select(
        struct(*(quoted(name) for name in names if name.lower() != "text")).alias(
            "others"
        ),
        xxhash64(as_text(host)).alias("host"),
        F.split(as_text(), "\n").alias("lines"),
    )
    boilerplate = _find_boilerplate(
        _count_lines_per_host(split, copies_once), max_ratio, min_pages
    )
    joined = join_group_aggregates(split, boilerplate, "host", "host_rows", "left")
    kept = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(col("boilerplate"), _line_key(line)),
    )
    cleaned = joined.select(
        "others", array_size("lines").alias("before"), kept.alias("kept")
    )
    restored = {
        name: (
            array_join("kept", "\n") if name.lower() == "text" else col("others")[name]
        )
        for name in names
    }
    return cleaned.select(
        *(column.alias(name) for name, column in restored.items()),
        coalesce("before", lit(0)).cast("long").alias("n_lines"),
        coalesce(col("before") - array_size("kept"), lit(0))
        .cast("long")
        .alias("n_dropped"),
    )


def _count_lines_per_host(pages: DataFrame, copies_once: bool) -> DataFrame:
    """For each `host` and `line`, the `rows` that have it and the `pages` that they count as."""
    # Every page also has one null key, so that the same aggregation yields the host's total.
    keys = array_union(
        coalesce(transform("lines", _line_key), array()), array(lit(None))
    )
    keyed = pages.select("host", keys.alias("keys"), lit(1).alias("rows"))
    rows = F.sum("rows").alias("rows")
    if copies_once:
        keyed = keyed.groupBy("host", sort_array("keys").alias("keys")).agg(rows)
    lines = keyed.select("host", explode("keys").alias("line"), "rows")
    return lines.groupBy("host", "line").agg(count("*").alias("pages"), rows)


def _find_boilerplate(counts: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Each `host` that is large enough to have any, with its `host_rows` and the sorted keys of its `boilerplate`."""
    repeated = materialize(counts.filter(col("rows") >= min_pages))
    totals = repeated.filter("line IS NULL").selectExpr(
        "host", "pages AS host_pages", "rows AS host_rows"
    )
    shares = join_group_aggregates(repeated, totals, "host", "host_rows")
    is_frequent = (col("pages") >= min_pages) & (
        col("pages") / col("host_pages") > max_ratio
    )
    frequent = collect_list(when(is_frequent, col("line")))
    return shares.groupBy("host", "host_rows").agg(
        sort_array(frequent).alias("boilerplate")
    )


def _line_key(line: Column) -> Column:
    """A hash of the line's content; null for a blank line."""
    content = btrim(line, lit(_PADDING))
    return when(content != "", xxhash64(content))


def _sorted_array_contains(ordered: Column, key: Column) -> Column:
    """Binary search, because copies of a long page make both its lines and the array many."""
    highest_bit = floor(log2(greatest(array_size(ordered), lit(1)))).cast("int")

    def advance(position: Column, bit: Column) -> Column:
        further = position + F.pow(2, bit).cast("int")
        return when(get(ordered, further) <= key, further).otherwise(position)

    found = get(ordered, aggregate(sequence(highest_bit, lit(0)), lit(0), advance))
    return coalesce(found == key, lit(False))
