"""Raw stacked feeds -> curated transaction table.

Order of steps (each one an operator of its own):

1. keep the first row of every transaction id (source, then record order);
2. drop rows without transaction, customer or product id;
3. fill a missing price from the catalogue; missing discount 0, quantity 1;
4. trim and title-case text, lower-case the channel;
5. parse day-first dates and drop those that do not parse;
6. keep quantity above zero;
7. backfill product name and category from the catalogue;
8. mask e-mail and phone; add revenue and calendar columns.

Deduplication comes before every validity check, so an invalid first version
of a transaction removes its later valid versions.  Everything after step 1
is row-wise, so the plan has one shuffle (by transaction id) and one
broadcast join of the catalogue.  Exact repeats need no step of their own:
the first copy of a transaction is never a repeat, so keep-first removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.clean import (
    drop_invalid_dates,
    drop_missing_keys,
    fill_defaults,
    filter_positive_quantity,
    parse_dates,
    standardize_text,
)
from tallyspark.operators.dedup import keep_first_by_key
from tallyspark.operators.derive import (
    add_calendar_columns,
    add_revenue,
    mask_pii,
    select_curated,
)
from tallyspark.operators.enrich import (
    backfill_attributes,
    catalogue_rows,
    fill_from_lookup,
    join_dimension,
    prepare_dimension,
)
from tallyspark.options import CurateOptions
from tallyspark.schema import CURATED_COLUMNS


def reference_side(catalogue: DataFrame, options: CurateOptions) -> DataFrame:
    """The catalogue side of the enrichment join for these options."""
    if options.dedupe_dimension:
        return prepare_dimension(catalogue)
    return catalogue_rows(catalogue)


def annotate_winners(
    winners: DataFrame,
    catalogue: DataFrame,
    options: CurateOptions = CurateOptions(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Steps 2 to 8 on rows that are already one per transaction id, keeping
    every row: ``passed`` tells whether it survives the key, date and
    quantity checks.  Keeps ``record_no`` and the columns in ``keep`` beside the
    curated ones."""
    keys_ok = (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    flagged = winners.withColumn("_keys_ok", keys_ok)
    joined = join_dimension(flagged, reference_side(catalogue, options), options)
    cleaned = fill_defaults(fill_from_lookup(joined))
    cleaned = standardize_text(cleaned, options=options)
    cleaned = parse_dates(cleaned, options=options)
    passed = (
        F.col("_keys_ok")
        & F.col("transaction_date").isNotNull()
        & (F.col("quantity") > 0)
    )
    enriched = backfill_attributes(cleaned.withColumn("passed", passed), options)
    out = add_calendar_columns(add_revenue(mask_pii(enriched)))
    return select_curated(out, (*CURATED_COLUMNS, "record_no", "passed", *keep))


def curate_winners(
    winners: DataFrame, catalogue: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """Curate rows that are already one per transaction id (steps 2 to 8).

    Every step is row-wise, so this also curates any subset of winners, for
    example the changed ids of one streaming micro-batch."""
    keyed = drop_missing_keys(winners)
    joined = join_dimension(keyed, reference_side(catalogue, options), options)
    cleaned = fill_defaults(fill_from_lookup(joined))
    cleaned = standardize_text(cleaned, options=options)
    cleaned = drop_invalid_dates(parse_dates(cleaned, options=options))
    cleaned = filter_positive_quantity(cleaned)
    enriched = backfill_attributes(cleaned, options)
    out = add_calendar_columns(add_revenue(mask_pii(enriched)))
    return select_curated(out)


def curate(
    stacked: DataFrame, catalogue: DataFrame, options: CurateOptions = CurateOptions()
) -> DataFrame:
    """The curated table: one row per surviving transaction id.

    NULL transaction ids are removed before the keep-first shuffle: they all
    collapse into one row that the key check drops anyway, and leaving them
    out keeps that group from landing on a single task.  Dates are parsed
    before the shuffle too (parsing is row-wise, so the result is the same):
    the date filter after keep-first then reads a column instead of having
    the parse pushed into it and evaluated a second time."""
    ids = stacked.filter(F.col("transaction_id").isNotNull())
    winners = keep_first_by_key(parse_dates(ids, options=options))
    return curate_winners(winners, catalogue, options)
