"""Build the entity-by-year panel from the long indicator feed.

The feed has one line per entity, year, programme and indicator. The panel
pivots the three panel indicators of a programme into columns (amount,
recipients, avg_benefit) and adds year-on-year growth per entity. Growth
compares consecutive rows of an entity, not calendar years: a year missing
from the source is skipped, never filled in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import exact_sum, parse_plain_decimal, r2, safe_divide

# The main programme of the feed, spelt exactly as in the catalogue.
MAIN_CATEGORY = "Family Income Grant"

# Feed indicator names (exact text) and the panel column each one fills.
PANEL_INDICATORS: dict[str, str] = {
    "Valor total pago às famílias": "amount",
    "Famílias atendidas": "recipients",
    "Benefício médio por família": "avg_benefit",
}

MEASURES = ["amount", "recipients", "avg_benefit"]
# Columns of the published CSV file and what they are called here.
PUBLISHED_COLUMNS = {
    "co_mun": "entity_id",
    "no_mun": "entity_name",
    "ano": "year",
    "social_categoria": "category",
    "social_subcategoria": "indicator",
    "valor": "value",
}
GROWTH_MEASURES = {"amount": "amount_growth_pct", "recipients": "recipients_growth_pct"}

PANEL_COLUMNS = [
    "entity_id",
    "entity_name",
    "year",
    "amount",
    "recipients",
    "avg_benefit",
    "amount_growth_pct",
    "recipients_growth_pct",
]


def measure_lines(
    feed: DataFrame,
    categories: Sequence[str] | None = (MAIN_CATEGORY,),
    indicators: Mapping[str, str] = PANEL_INDICATORS,
) -> DataFrame:
    """Feed lines that fill a panel cell: exact category, known entity and
    year, a mapped indicator and a parseable number.

    Duplicate copies of a line are kept: every aggregate below picks one line
    by line_id, so copies cannot change the result and need no extra shuffle.
    Category and indicator filters are literal lists, so they are pushed into
    the Parquet scan."""
    mapping = F.create_map(*[x for k, v in indicators.items() for x in (F.lit(k), F.lit(v))])
    cond = (
        F.col("entity_id").isNotNull()
        & F.col("year").isNotNull()
        & F.col("indicator").isin(list(indicators))
    )
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    return (
        feed.where(cond)
        .select(
            "line_id",
            "entity_id",
            "entity_name",
            "state",
            "year",
            "category",
            "published_at",
            mapping[F.col("indicator")].alias("measure"),
            parse_plain_decimal("value").alias("number"),
        )
        .where(F.col("number").isNotNull())
    )


def pivot_measures(
    lines: DataFrame,
    keys: Sequence[str] = ("entity_id", "year"),
    pick: str = "first_line",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """One row per key with one column per measure.

    ``pick="first_line"``: each measure takes its lowest line_id's number.
    ``pick="latest"``: each measure takes its latest line (largest
    published_at, ties to the larger line_id), so corrections win.
    entity_name and state come from the row's lowest used line_id.

    The pivot is a set of conditional ``min_by``/``max_by`` aggregates in one
    pass: a measure's ordering is null on lines of other measures, and
    ``min_by`` skips null orderings."""
    aggs = []
    for m in measures:
        is_m = F.col("measure") == F.lit(m)
        if pick == "first_line":
            aggs.append(F.min_by("number", F.when(is_m, F.col("line_id"))).alias(m))
        elif pick == "latest":
            order = F.when(is_m, F.struct("published_at", "line_id"))
            aggs.append(F.max_by("number", order).alias(m))
        else:
            raise ValueError(f"unknown pick {pick!r}")
    first = F.min_by(F.struct("entity_name", "state"), F.col("line_id")).alias("_first")
    return (
        lines.groupBy(*keys)
        .agg(first, *aggs)
        .select(
            *keys,
            F.col("_first.entity_name").alias("entity_name"),
            F.col("_first.state").alias("state"),
            *measures,
        )
    )


def growth_filled(x: Column, w: Window) -> Column:
    """Growth in percent against the previous row, carrying values over nulls.

    f is x with nulls replaced by the last earlier non-null value; growth is
    r2((f / f_prev - 1) * 100), null on the first row or when f_prev is null
    or 0. So 100, null, 150 gives null, 0, 50."""
    prev = F.last(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    f = F.coalesce(x, prev)
    return r2((safe_divide(f, prev) - F.lit(1.0)) * F.lit(100.0))


def growth_unfilled(x: Column, w: Window) -> Column:
    """Growth in percent against the previous row's own value; null when
    either is null or the previous is 0. So 100, null, 150 gives all nulls."""
    prev = F.lag(x, 1).over(w)
    return r2((safe_divide(x, prev) - F.lit(1.0)) * F.lit(100.0))


def add_growth(
    panel: DataFrame,
    entity_keys: Sequence[str] = ("entity_id",),
    ffill: bool = True,
    measures: Mapping[str, str] = GROWTH_MEASURES,
) -> DataFrame:
    """Append growth columns computed over each entity's rows by year.

    All growth columns share one window spec, so Spark sorts once."""
    w = Window.partitionBy(*entity_keys).orderBy("year")
    fn = growth_filled if ffill else growth_unfilled
    return panel.select("*", *[fn(F.col(m), w).alias(out) for m, out in measures.items()])


def build_panel(
    feed: DataFrame,
    category: str = MAIN_CATEGORY,
    indicators: Mapping[str, str] = PANEL_INDICATORS,
    keep_state: bool = False,
) -> DataFrame:
    """The entity-by-year panel of one programme with growth rates.

    The lines are hash-partitioned by entity once; the pivot and the growth
    window both run on that partitioning, so the plan has a single shuffle."""
    lines = measure_lines(feed, [category], indicators).repartition("entity_id")
    panel = add_growth(pivot_measures(lines))
    cols = PANEL_COLUMNS + (["state"] if keep_state else [])
    return panel.select(*cols)


def build_panel_as_of(
    feed: DataFrame,
    as_of,
    category: str = MAIN_CATEGORY,
    indicators: Mapping[str, str] = PANEL_INDICATORS,
) -> DataFrame:
    """The panel as it could be known at ``as_of``: only lines published by
    then count, and each measure takes its cell's latest counted line."""
    ts = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    known = feed.where(F.col("published_at") <= ts)
    lines = measure_lines(known, [category], indicators).repartition("entity_id")
    return add_growth(pivot_measures(lines, pick="latest")).select(*PANEL_COLUMNS)


def build_category_panel(
    feed: DataFrame,
    categories: Sequence[str],
    indicators: Mapping[str, str] = PANEL_INDICATORS,
) -> DataFrame:
    """The panel of several programmes at once, keyed by category too; growth
    runs over an entity's rows of one category."""
    lines = measure_lines(feed, categories, indicators).repartition("entity_id")
    panel = add_growth(
        pivot_measures(lines, keys=("category", "entity_id", "year")),
        entity_keys=("entity_id", "category"),
    )
    return panel.select("category", *PANEL_COLUMNS)


def unfilled_growth(panel: DataFrame) -> DataFrame:
    """The stricter growth variant over an existing panel."""
    return add_growth(
        panel.select("entity_id", "year", "amount", "recipients"), ffill=False
    ).select("entity_id", "year", "amount_growth_pct", "recipients_growth_pct")


def year_gaps(panel: DataFrame, published_years: Sequence[int]) -> DataFrame:
    """Per entity: first and last year, rows present and the published years
    missing inside that span (sorted, empty when none).

    ``published_years`` is the sorted list of years the panel has at all, a
    calendar-bounded list; a year no entity has is never reported missing."""
    years = F.array(*[F.lit(int(y)) for y in published_years]) if published_years else F.array().cast("array<int>")
    spans = panel.groupBy("entity_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_present"),
        F.collect_set("year").alias("_have"),
    )
    in_span = F.filter(years, lambda y: (y >= F.col("first_year")) & (y <= F.col("last_year")))
    return spans.select(
        "entity_id",
        "first_year",
        "last_year",
        "years_present",
        F.array_except(in_span, F.col("_have")).alias("missing_years"),
    )


def state_year_totals(panel_with_state: DataFrame) -> DataFrame:
    """Entities, total amount and families per state and year; a null state
    is its own group and totals are exact to the cent."""
    return panel_with_state.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("entities"),
        exact_sum("amount").alias("total_amount"),
        exact_sum("recipients").alias("total_recipients"),
    )


def latest_year_rows(panel: DataFrame) -> DataFrame:
    """Rows of the table-wide latest year (not each entity's own latest).

    The latest year is a one-row aggregate joined back on equality, so the
    plan stays lazy and the tiny side is broadcast."""
    latest = panel.agg(F.max("year").alias("year"))
    return panel.join(F.broadcast(latest), "year", "left_semi")


def normalize_schema(df: DataFrame, renames: Mapping[str, str], types: Mapping[str, str]) -> DataFrame:
    """Rename source columns and cast them in one projection.

    ``renames`` maps source to target names; ``types`` maps target names to
    Spark SQL types. Casts are ``try_cast``, so a malformed value becomes
    null instead of failing the job; unlisted columns are dropped."""
    cols = []
    for src, dst in renames.items():
        c = F.col(src)
        if dst in types:
            c = c.try_cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def published_feed(lines: DataFrame) -> DataFrame:
    """The lines of published CSV files, all text, in the form of the feed.

    A line's file and its place there stand for its number. Codes and years
    that are no whole numbers become null, and so do empty names."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    named = normalize_schema(
        lines.select("*", place.alias("line_id")),
        PUBLISHED_COLUMNS | {"line_id": "line_id"},
        {"entity_id": "bigint", "year": "int"},
    )
    return named.withColumns({
        "entity_name": F.nullif("entity_name", F.lit("")),
        "state": F.lit(None).cast("string"),
        "published_at": F.lit(None).cast("timestamp"),
    })


def filter_years(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows with start <= year <= end (either bound optional)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("year") >= F.lit(int(start)))
    if end is not None:
        cond = cond & (F.col("year") <= F.lit(int(end)))
    return df.where(cond)
