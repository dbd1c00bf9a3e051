"""Key, not-null, length and range constraints for Parquet tables, which have no native enforcement."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from countyweave.functions.rounding import round_to_decimal, round_to_integer
from countyweave.operators.frames import require_columns
from countyweave.operators.ordering import number_sorted_rows, sort_into_partitions
from countyweave.operators.skew import salted_join
from countyweave.storage.scratch import materialize

MISSING = "missing"
TOO_LONG = "too_long"
OVERFLOW = "overflow"
ORPHAN = "orphan"
REPEATED_KEY = "repeated_key"
ALREADY_STORED = "already_stored"


@dataclass(frozen=True)
class ColumnSpec:
    """The name, type and constraints of a stored column.

    Attributes:
        max_length: The maximum string length, excluding trailing spaces.
        references: The parent table of a foreign key. Each non-null value must exist in its same-named key column.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    references: "TableSpec | None" = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A ``numbered`` table starts with a sequential surrogate ``id`` assigned in key order.

    Loads never insert a duplicate ``key``. Rows written by other means may, unless ``key_is_enforced`` is set.
    """

    name: str
    fields: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    numbered: bool = False
    partition_by: tuple[str, ...] = ()
    key_is_enforced: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the surrogate id."""
        return [column.name for column in self.fields]

    @property
    def stored_fields(self) -> tuple[ColumnSpec, ...]:
        """The stored columns, including the surrogate id if there is one."""
        return (
            (ColumnSpec("id", "bigint", required=True), *self.fields)
            if self.numbered
            else self.fields
        )

    @property
    def schema(self) -> str:
        """The stored columns as a DDL string."""
        return ", ".join(
            f"{column.name} {column.type}" for column in self.stored_fields
        )

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The primary key, followed by any other unique key."""
        return ([("id",)] if self.numbered else []) + (
            [self.key] if self.key_is_enforced else []
        )

    @property
    def references(self) -> dict[str, "TableSpec"]:
        """A mapping from each foreign key column to its parent table."""
        return {
            column.name: column.references
            for column in self.fields
            if column.references is not None
        }

    def with_inherited_limits(self) -> "TableSpec":
        """Return a copy in which foreign key columns inherit the length limit of the column they reference."""
        limits = {
            key.name: key.max_length
            for parent in self.references.values()
            for key in parent.fields
        }
        fields = (
            replace(column, max_length=limits.get(column.name, column.max_length))
            for column in self.fields
        )
        return replace(self, fields=tuple(fields))


@dataclass(frozen=True)
class RowViolation:
    """A row-level constraint violation, detected by ``condition``, a SQL predicate that is never null."""

    problem: str
    column: str
    condition: str


@dataclass(frozen=True, eq=False)
class Load:
    """Candidate rows for a table, validated and split into accepted and rejected rows.

    Row-level violations are rejected first, then orphaned foreign keys, then keys that already exist in the
    table. Any remaining rows with a duplicate key are all rejected, even if identical, because the data
    provides no tie-breaker.

    Attributes:
        spec: The target table definition.
        candidates: The input rows, before numeric rounding.
        parents: The parent table per foreign key column, which must contain each non-null value exactly once.
        keys_are_unique: Whether the candidates are already grouped by key, so the duplicate check can be skipped.
        stored_keys: The distinct keys already in the table.
        written: The materialized candidates, each with its row-level rejection ``reason``.
    """

    spec: TableSpec
    candidates: DataFrame
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    keys_are_unique: bool = False
    stored_keys: DataFrame | None = None
    written: DataFrame | None = None

    def materialized(self) -> "Load":
        """Return this load with its candidates validated and materialized, to avoid recomputation on reuse.

        Candidates for a numbered table are also sorted, accepted rows first, so that one materialized table
        serves both quarantining and id assignment.
        """
        if self.written is not None:
            return self
        if not self.spec.numbered:
            written = materialize(self.screened, self.spec.name)
            return replace(self, candidates=written.drop("reason"), written=written)
        validated = self.screened
        if not self.keys_are_unique:
            duplicates = find_duplicate_keys(
                validated.filter("reason IS NULL"), self.spec.key
            )
            reason = (
                f"coalesce(reason, if(row_count > 1, '{REPEATED_KEY}', NULL)) AS reason"
            )
            validated = salted_join(
                validated, duplicates, self.spec.key, "left"
            ).selectExpr(*self.spec.columns, reason)
        written = sort_into_partitions(validated, ["reason", *self.spec.key])
        return replace(
            self,
            candidates=written.select(self.spec.columns),
            keys_are_unique=True,
            written=written,
        )

    def final_rows(self, first_id: int = 1) -> DataFrame:
        """Return the accepted rows in the stored schema, with surrogate ids if the table is numbered."""
        if not self.spec.numbered:
            return self.accepted
        cast_exprs = [f"{expr} AS {name}" for name, expr in self._stored_values.items()]
        accepted = self.materialized().written.filter("reason IS NULL")
        return number_sorted_rows(
            accepted.selectExpr(*cast_exprs, "_slice", "_serial"), first_id
        )

    @property
    def is_fit(self) -> str:
        """A SQL predicate that is true for candidates with no row-level violations."""
        return (
            " AND ".join(f"NOT ({check.condition})" for check in self._faults) or "true"
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The rows that pass validation, rounded and cast to the table's column types."""
        cast_exprs = [f"{expr} AS {name}" for name, expr in self._stored_values.items()]
        valid_rows = self.screened.filter("reason IS NULL").selectExpr(*cast_exprs)
        if self.keys_are_unique:
            return valid_rows
        aggs = [
            F.expr(f"first({name}) AS {name}")
            for name in self.spec.columns
            if name not in self.spec.key
        ]
        per_key = valid_rows.groupBy(*self.spec.key).agg(
            F.expr("count(*) AS _holders"), *aggs
        )
        return per_key.filter("_holders = 1").selectExpr(*self.spec.columns)

    @cached_property
    def rejected(self) -> DataFrame:
        """The rows that fail validation, with their original values and the first applicable ``reason``."""
        invalid_rows = self.screened.filter("reason IS NOT NULL")
        if self.keys_are_unique:
            return invalid_rows
        valid_rows = self.screened.filter("reason IS NULL")
        duplicates = salted_join(
            valid_rows,
            find_duplicate_keys(valid_rows, self.spec.key),
            self.spec.key,
            "left_semi",
        )
        return invalid_rows.unionByName(
            duplicates.withColumn("reason", lit(REPEATED_KEY))
        )

    def violations(self, *problems: str) -> DataFrame:
        """Return one row per candidate and ``column_name`` with one of the given ``problem`` types."""
        exprs = [
            f"if({check.condition}, struct('{check.column}', '{check.problem}'), NULL)"
            for check in self._faults
            if check.problem in problems
        ]
        typed_array = f"cast(array({', '.join(exprs)}) AS array<struct<column_name: string, problem: string>>)"
        return self.candidates.selectExpr(
            f"inline(array_compact({typed_array}))", *self.spec.columns
        )

    def null_counts(self) -> DataFrame:
        """Return the ``candidate_count`` and ``null_count`` for each required ``column_name``."""
        null_count_exprs = [
            f"count_if({name} IS NULL) AS {name}" for name in self._required
        ]
        counts = self.candidates.selectExpr(
            "count(*) AS candidate_count", *null_count_exprs
        )
        unpivoted = counts.unpivot(
            "candidate_count", self._required, "column_name", "null_count"
        )
        return unpivoted.select("column_name", "candidate_count", "null_count")

    @cached_property
    def screened(self) -> DataFrame:
        """The candidates with their first rejection ``reason`` or null, checked independently of each other."""
        if self.written is not None:
            return self.written.select(*self.spec.columns, "reason")
        df, checks = self.candidates, list(self._faults)
        for name, parent in self.parents.items():
            df = df.join(
                parent.selectExpr(name, f"true AS _known_{name}"), name, "left"
            )
            checks.append(
                RowViolation(
                    ORPHAN, name, f"{name} IS NOT NULL AND _known_{name} IS NULL"
                )
            )
        reasons = [
            f"if({check.condition}, '{check.problem}: {check.column}', NULL)"
            for check in checks
        ]
        if self.stored_keys is not None:
            df = df.join(
                self.stored_keys.withColumn("_stored", lit(ALREADY_STORED)),
                list(self.spec.key),
                "left",
            )
            reasons.append("_stored")
        return df.selectExpr(
            *self.spec.columns,
            f"coalesce({', '.join([*reasons, 'string(NULL)'])}) AS reason",
        )

    @cached_property
    def _required(self) -> list[str]:
        return [column.name for column in self.spec.fields if column.required]

    @cached_property
    def _stored_values(self) -> dict[str, str]:
        """A mapping from each column name to the SQL that casts it to its declared type."""
        require_columns(self.candidates, self.spec.columns)
        source_types = dict(self.candidates.dtypes)
        return {
            column.name: _build_cast_sql(column, source_types[column.name])
            for column in self.spec.fields
        }

    @cached_property
    def _faults(self) -> list[RowViolation]:
        checks = [
            RowViolation(MISSING, name, f"{name} IS NULL") for name in self._required
        ]
        for column in self.spec.fields:
            name, cast_expr = column.name, self._stored_values[column.name]
            if column.max_length is not None:
                too_long = f"length(rtrim({name})) > {column.max_length}"
                checks.append(
                    RowViolation(TOO_LONG, name, f"{name} IS NOT NULL AND {too_long}")
                )
            elif cast_expr != name:
                checks.append(
                    RowViolation(
                        OVERFLOW, name, f"{name} IS NOT NULL AND {cast_expr} IS NULL"
                    )
                )
        return checks


def _build_cast_sql(column: ColumnSpec, source_type: str) -> str:
    if source_type == column.type:
        return column.name
    if source_type.startswith(
        ("double", "float", "decimal", "bigint", "int", "smallint", "tinyint")
    ):
        if column.type.startswith("decimal"):
            return round_to_decimal(column.name, column.type)
        if column.type in ("int", "bigint"):
            return round_to_integer(column.name, column.type)
    raise TypeError(
        f"Column {column.name} is {source_type} and cannot be stored as {column.type}"
    )


def aggregate_with_dimension(
    df: DataFrame, spec: TableSpec, grain: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by dimension key and ``grain``, joined to the dimension that the same rows would load.

    A key is accepted if all its valid rows have the same attributes. This is checked after aggregation to
    avoid a second scan of ``df``. ``grain`` must have low cardinality per key, as years do.
    """
    attribute_cols = ", ".join(name for name in spec.columns if name not in spec.key)
    valid_attributes = f"if({Load(spec, df).is_fit}, struct({attribute_cols}), NULL)"
    min_max_aggs = [
        F.expr(f"min({valid_attributes}) AS _first"),
        F.expr(f"max({valid_attributes}) AS _last"),
    ]
    grouped = df.groupBy(*spec.key, *grain).agg(*aggs, *min_max_aggs)
    window = Window.partitionBy(*spec.key)
    with_min_max = grouped.withColumns(
        {"_first": F.min("_first").over(window), "_last": F.max("_last").over(window)}
    )
    return with_min_max.filter("_first = _last").select(
        *grouped.columns[: -len(min_max_aggs)], "_first.*"
    )


def find_duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    counts = df.dropna(subset=key).groupBy(*key).agg(F.expr("count(*) AS row_count"))
    return counts.filter("row_count > 1")


def find_orphan_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], count_expr: str = "1"
) -> DataFrame:
    """Return each non-null ``orphan_value`` missing from its parent, with its ``column_name`` and ``row_count``.

    All columns are counted in one scan of ``df``, and only distinct values are joined to the parents.
    If ``df`` is already aggregated, ``count_expr`` gives the number of source rows each row represents.
    """

    def unpivot_as_strings(
        source_df: DataFrame, columns: list[str], *extra_exprs: str
    ) -> DataFrame:
        pairs = ", ".join(f"'{name}', string({name})" for name in columns)
        return source_df.selectExpr(
            f"stack({len(columns)}, {pairs}) AS (column_name, orphan_value)",
            *extra_exprs,
        )

    join_keys = ["column_name", "orphan_value"]
    unpivoted = unpivot_as_strings(
        df, list(parents), f"{count_expr} AS _copies"
    ).filter("orphan_value IS NOT NULL")
    counts = unpivoted.groupBy(*join_keys).agg(F.expr("sum(_copies) AS row_count"))
    for name, parent in parents.items():
        counts = counts.join(unpivot_as_strings(parent, [name]), join_keys, "left_anti")
    return counts
