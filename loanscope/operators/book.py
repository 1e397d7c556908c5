"""Current-state views of the versioned extracts.

The loan and borrower extracts carry one row per entity and extract time plus
re-sent copies. ``latest_version`` keeps each key's newest row with a window
ranked per key: one shuffle on the key, and Spark adds a partial group limit
before that shuffle so old versions and copies are dropped map-side.

Rows whose key is null cannot be matched to a version; when they are kept they
are deduplicated on their full content, and the content (not the null key)
decides their partition, so a large null group never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def version_keys(df: DataFrame, key: str) -> list[Column]:
    """What the versions of one row share: ``key``, or the whole content where it is null."""
    others = [c for c in df.columns if c != key]
    return [F.col(key), F.when(F.col(key).isNull(), F.struct(*others))]


def latest_version(df: DataFrame, key: str, ts: str, keep_null_keys: bool = True) -> DataFrame:
    """One row per non-null ``key``: its row with the latest ``ts``.

    With ``keep_null_keys`` rows with a null key stay, exact copies once;
    otherwise they are dropped.
    """
    if keep_null_keys:
        keys = version_keys(df, key)
        source = df
    else:
        keys = [F.col(key)]
        source = df.where(F.col(key).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return source.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_book(loans: DataFrame) -> DataFrame:
    """The loan book: exact repeats once, each non-null loan_id at its latest row.

    Rows with a null loan_id stay (deduplicated), since the reports count them
    wherever they count rows.
    """
    return latest_version(loans, "loan_id", "updated_at", keep_null_keys=True)


def current_loans(loans: DataFrame) -> DataFrame:
    """The current loan table: one row per non-null loan_id, its latest row."""
    return latest_version(loans, "loan_id", "updated_at", keep_null_keys=False)


def current_borrowers(customers: DataFrame) -> DataFrame:
    """Each customer_id's latest customers row."""
    return latest_version(customers, "customer_id", "updated_at", keep_null_keys=False)


def distinct_partners(institutions: DataFrame) -> DataFrame:
    """Distinct institutions rows; a loan matches once per distinct row of its id."""
    return institutions.select("institution_id", "institution_name").distinct()


def disbursed(book: DataFrame) -> DataFrame:
    """Book rows with a disbursement date."""
    return book.where(F.col("disbursement_date").isNotNull())


def book_as_of(loans: DataFrame, as_of) -> DataFrame:
    """The book as it stood at ``as_of``: only rows extracted at or before it."""
    moment = F.lit(str(as_of)).cast("timestamp_ntz")
    return current_book(loans.where(F.col("updated_at") <= moment))
