"""Loan book validation. Every raw row is classified as exactly one of duplicate, valid or quarantined.

Each table is deduplicated on its natural key and then checked against the validation rules. Parent tables are
validated first, so quarantining a borrower cascades to its facilities and their transactions.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.dedup import deduplicate_clustered, deduplicate_skewed
from loanlens.operators.frames import union_all
from loanlens.operators.history import STANDARD_LOOKBACK, fold_old_periods
from loanlens.operators.joins import left_join_salted
from loanlens.operators.skew import HotKeys, find_hot_keys, estimate_sort_partitions
from loanlens.schemas import (
    BOOK_TABLES,
    BORROWERS,
    FACILITIES,
    TRANSACTIONS,
    RawBook,
    TableSpec,
)
from loanlens.workspace import Stage, stage

# Maps a failure reason to the predicate (SQL or Column) that valid rows satisfy. A null result counts as a failure.
Rules = Mapping[str, str | Column]

BORROWER_RULES = {
    "missing_id": "borrower_id IS NOT NULL",
    "bad_revenue": "annual_revenue > 0",
}
FACILITY_RULES = {
    "missing_id": "facility_id IS NOT NULL",
    "invalid_borrower": "has_valid_parent",
    "bad_limit": "credit_limit > 0",
    "missing_disbursement": "disbursement_date IS NOT NULL",
}
POSITION_RULES = {
    "missing_date": "period_end_date IS NOT NULL",
    "bad_exposure": "outstanding_exposure >= 0",
    "missing_dpd": "days_past_due IS NOT NULL",
}
TRANSACTION_RULES = {"invalid_facility": "has_valid_parent", **POSITION_RULES}

# Transaction rules that can be checked without the facilities table.
STANDALONE_TRANSACTION_RULES = {
    "missing_id": "facility_id IS NOT NULL",
    **POSITION_RULES,
}

# Borrower and facility rows are wider, so each counts as this many transaction rows when sizing partitions.
PARENT_ROW_WEIGHT = 4


def passes(rule: str | Column) -> Column:
    """Return a non-null boolean column indicating whether a row satisfies the rule."""
    return (
        F.expr(f"({rule}) <=> true") if isinstance(rule, str) else rule.eqNullSafe(True)
    )


def passes_all(rules: Rules) -> Column:
    """Return a non-null boolean column indicating whether a row satisfies every rule."""
    return reduce(operator.and_, map(passes, rules.values()))


def validate_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_valid`` and ``reasons``: the semicolon-separated names of the failed rules, or null for a valid row."""
    failed_rules = F.concat_ws(
        ";",
        *[F.when(passes(rule), None).otherwise(name) for name, rule in rules.items()],
    )
    return df.withColumns(
        {"is_valid": passes_all(rules), "reasons": F.nullif(failed_rules, F.lit(""))}
    )


def with_valid_parent_flag(valid_df: DataFrame) -> DataFrame:
    """Flag valid parent rows so that their children satisfy ``has_valid_parent`` after a left join."""
    return valid_df.selectExpr("*", "true AS has_valid_parent")


@dataclass(frozen=True)
class ValidatedTable:
    """A deduplicated table with ``is_valid`` and ``reasons`` columns.

    Each row represents ``copies`` raw rows and ``keys`` natural keys. ``keys`` is 1 unless old periods were compacted.
    """

    spec: TableSpec
    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.where("is_valid").selectExpr(self.spec.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.where("NOT is_valid").selectExpr(*self.spec.columns, "reasons")

    def passing(self, rule_name: str) -> DataFrame:
        """Return the deduplicated rows that pass the given rule, even if they fail others."""
        failed = F.array_contains(F.split("reasons", ";"), rule_name)
        return self.rows.where(F.col("is_valid") | ~failed).selectExpr(
            self.spec.columns
        )

    @property
    def counts(self) -> DataFrame:
        """A single row reconciling the raw row count with the duplicate, valid and quarantined counts."""
        return self.rows.selectExpr(
            f"'{self.spec.name}' AS table_name",
            "coalesce(sum(copies), 0) AS raw_rows",
            "coalesce(sum(copies - keys), 0) AS duplicate_rows",
            "coalesce(sum(keys) FILTER (WHERE is_valid), 0) AS valid_rows",
            "coalesce(sum(keys) FILTER (WHERE NOT is_valid), 0) AS quarantined_rows",
        )


class ValidatedBook:
    """Validation results for a raw loan book. Each table is validated lazily on first access.

    ``extra_rules`` maps a table name to rules applied in addition to the defaults; they may reference parent columns
    as well as the table's own. ``store`` is applied to each validated table before its children are validated.
    """

    def __init__(
        self,
        raw: RawBook,
        extra_rules: Mapping[str, Rules] | None = None,
        store: Callable[
            [TableSpec, DataFrame], DataFrame
        ] = lambda spec, validated_df: validated_df,
    ):
        self.raw = raw
        self._store = store
        self._extra_rules = extra_rules or {}
        unknown_tables = set(self._extra_rules) - {spec.name for spec in BOOK_TABLES}
        if unknown_tables:
            raise ValueError(
                f"rules were given for unknown tables: {sorted(unknown_tables)}"
            )

    @cached_property
    def borrowers(self) -> ValidatedTable:
        deduplicated_df = deduplicate_skewed(
            self.raw.borrowers.selectExpr(BORROWERS.columns),
            BORROWERS.key,
            self._borrower_tasks,
        )
        return self._judge(BORROWERS, deduplicated_df, BORROWER_RULES)

    @cached_property
    def facilities(self) -> ValidatedTable:
        # A borrower can have any number of facilities, so this is the only join in the book that needs salting.
        joined_df = left_join_salted(
            self.facility_survivors,
            with_valid_parent_flag(self.borrowers.valid),
            key="borrower_id",
            spread_by=FACILITIES.key,
            hot=self._hot_borrowers,
            tasks=max(
                filter(None, [self._borrower_tasks, self._facility_tasks]), default=None
            ),
        )
        return self._judge(
            FACILITIES, joined_df, FACILITY_RULES, *BORROWERS.value_columns
        )

    @cached_property
    def transactions(self) -> ValidatedTable:
        # Deduplication leaves at most one row per facility per day, so this join has no hot keys.
        joined_df = self.transaction_survivors.join(
            with_valid_parent_flag(self.accounts), "facility_id", "left"
        )
        return self._judge(TRANSACTIONS, joined_df, TRANSACTION_RULES)

    @cached_property
    def facility_survivors(self) -> DataFrame:
        facilities = self.raw.facilities.selectExpr(FACILITIES.columns)
        return deduplicate_skewed(facilities, FACILITIES.key, self._facility_tasks)

    @cached_property
    def transaction_survivors(self) -> DataFrame:
        return deduplicate_clustered(
            self.raw.transactions.selectExpr(TRANSACTIONS.columns), TRANSACTIONS.key
        )

    @property
    def tables(self) -> tuple[ValidatedTable, ValidatedTable, ValidatedTable]:
        return self.borrowers, self.facilities, self.transactions

    @property
    def counts(self) -> DataFrame:
        """Raw, duplicate, valid and quarantined row counts per table."""
        return union_all(table.counts for table in self.tables)

    @property
    def quarantines(self) -> dict[str, DataFrame]:
        """Quarantined rows with their failure reasons, keyed by table name."""
        return {table.spec.name: table.quarantined for table in self.tables}

    @cached_property
    def accounts(self) -> DataFrame:
        """Valid facilities enriched with their borrower's columns."""
        return self.facilities.rows.where("is_valid").selectExpr(
            *FACILITIES.columns, *BORROWERS.value_columns
        )

    def store_accounts(self, columns: Sequence[str], keep: Stage = stage) -> None:
        """Replace ``accounts`` with a materialized projection of ``columns``, for jobs that join it several times.

        ``columns`` must include ``facility_id`` and any parent columns referenced by extra transaction rules.
        """
        self.accounts = keep(self.accounts.select(*columns))

    @property
    def positions(self) -> DataFrame:
        """Transactions that pass validation, assuming their facility is valid.

        Use these in queries that end in an inner join with ``accounts``, to avoid joining the history twice.
        """
        if TRANSACTIONS.name in self._extra_rules:
            return self.transactions.valid
        return self.transaction_survivors.where(passes_all(POSITION_RULES)).drop(
            "copies"
        )

    def per_facility(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each facility independently, to the valid history.

        Invalid facilities are filtered out afterwards so that the join reuses the existing partitioning and sort order.
        """
        return transform(self.positions).join(self.accounts, "facility_id", "left_semi")

    @cached_property
    def _borrower_tasks(self) -> int | None:
        return estimate_sort_partitions(self.raw.borrowers, PARENT_ROW_WEIGHT)

    @cached_property
    def _facility_tasks(self) -> int | None:
        return estimate_sort_partitions(
            self.raw.facilities, PARENT_ROW_WEIGHT, self._hot_borrowers.table_rows
        )

    @cached_property
    def _hot_borrowers(self) -> HotKeys:
        return find_hot_keys(self.raw.facilities, "borrower_id")

    def _judge(
        self, spec: TableSpec, df: DataFrame, default_rules: Rules, *parent_columns: str
    ) -> ValidatedTable:
        extra_rules = self._extra_rules.get(spec.name, {})
        conflicting_names = set(default_rules) & set(extra_rules)
        if conflicting_names:
            raise ValueError(
                f"{spec.name} already has rules named {sorted(conflicting_names)}"
            )
        validated_df = validate_rows(df, {**default_rules, **extra_rules})
        output_columns = [
            *spec.columns,
            *parent_columns,
            "is_valid",
            "reasons",
            "copies",
            "1L AS keys",
        ]
        return ValidatedTable(
            spec, self._store(spec, validated_df.selectExpr(output_columns))
        )


class StagedBook:
    """Validation results for multi-output jobs, computed in one pass and materialized by ``keep``.

    Provides complete ``counts``, ``quarantines`` and ``accounts``, but not the full history. ``recent_positions`` holds
    each facility's latest ``periods`` valid transactions, by default enough to build its snapshot.
    """

    def __init__(
        self,
        raw: RawBook,
        extra_rules: Mapping[str, Rules] | None = None,
        periods: int = STANDARD_LOOKBACK.periods,
        keep: Stage = stage,
    ):
        def stage_table(spec: TableSpec, validated_df: DataFrame) -> DataFrame:
            return keep(
                fold_old_periods(validated_df, periods)
                if spec == TRANSACTIONS
                else validated_df
            )

        book = ValidatedBook(raw, extra_rules, stage_table)
        self.quarantines = book.quarantines
        self.accounts = book.accounts
        self._recent = book.transactions.valid
        self._tables = book.tables
        self._keep = keep

    @cached_property
    def recent_positions(self) -> DataFrame:
        """Recent valid transactions. Staging loses the partitioning, so large books are repartitioned by facility."""
        num_partitions = estimate_sort_partitions(self._recent)
        return (
            self._recent.repartition(num_partitions, "facility_id")
            if num_partitions
            else self._recent
        )

    @property
    def counts(self) -> DataFrame:
        """Raw, duplicate, valid and quarantined row counts per table."""
        return union_all(table.counts for table in self._tallies)

    @property
    def key_profile(self) -> DataFrame:
        """Profile of null and duplicate keys in the raw tables."""
        return union_all(key_profile(table.rows, table.spec) for table in self._tallies)

    @cached_property
    def _tallies(self) -> list[ValidatedTable]:
        """Each table's counts, aggregated in one scan by validation status and null pattern of the key columns."""

        def select_null_patterns(table: ValidatedTable) -> DataFrame:
            key_flags = [
                F.when(F.isnotnull(column), True).alias(column)
                for column in table.spec.key
            ]
            return table.rows.select(
                F.lit(table.spec.name).alias("table_name"),
                *key_flags,
                "is_valid",
                "copies",
                "keys",
            )

        patterns_df = union_all(map(select_null_patterns, self._tables))
        count_columns = ["copies", "keys"]
        counts_df = patterns_df.groupBy(patterns_df.drop(*count_columns).columns).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        # Each table has at most eight rows here. Coalesce to one partition so later aggregations avoid a shuffle.
        staged_df = self._keep(counts_df).coalesce(1)
        return [
            ValidatedTable(spec, staged_df.where(F.col("table_name") == spec.name))
            for spec in BOOK_TABLES
        ]
