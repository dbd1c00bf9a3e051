"""Read and write relational database tables over JDBC."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from countyweave.session import is_local_mode
from countyweave.storage import paths
from countyweave.storage.scratch import scratch_dir

SETTING_PREFIX = "spark.countyweave.jdbc."
JDBC_BATCH_SIZE = 10_000
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` is the cluster's limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_config(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client from ``spark.countyweave.jdbc.url``, ``.user``, ``.password`` and ``.connections``.

        A local session without a URL gets a new embedded database, visible only to its own process.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        credentials = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name) is not None
        }
        jdbc_url = url or get_setting("url") or _embedded_url(spark)
        return cls(
            spark,
            jdbc_url,
            credentials,
            int(get_setting("connections") or cls.connections),
        )

    def has(self, table: str) -> bool:
        """Return whether the table is readable. Uses a probe query, as catalog queries aren't portable."""
        try:
            self.execute([f"SELECT 1 FROM {table} WHERE 1 = 0"])
        except Py4JJavaError:
            return False
        return True

    def replace(
        self, table: str, df: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite a table, including its schema. ``column_types`` overrides Spark's default type mapping.

        Tasks commit independently, so one that fails just after its commit and is retried writes
        duplicate rows. A row count check detects this and triggers a rewrite of the table.
        """
        column_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in (column_types or {}).items()
        )
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            self._write(
                table,
                df,
                "overwrite",
                {"createTableColumnTypes": column_ddl} if column_ddl else {},
            )
            if (actual_count := self.count(table)) == expected_count:
                return
        raise RuntimeError(
            f"{expected_count} rows were sent to {table}, but it holds {actual_count}"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self._write(table, df, "append", {})

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        split_points: Sequence[float] = (),
    ) -> DataFrame:
        """Read a table, range-partitioned on the numeric ``partition_column`` at the given ``split_points``.

        Filters on the result are pushed down to the database. Quantiles make better split points than the
        equal strides of Spark's built-in partitioning, which a single outlier can skew.
        """
        predicates = None
        if partition_column is not None and split_points:
            column = self.quoted(partition_column)
            bounds = [f"{point:.16e}" for point in sorted(set(split_points))]
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *(
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ),
                f"{column} >= {bounds[-1]}",
            ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database, using its native SQL dialect."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._options)
            .load()
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.query(f"SELECT count(*) AS row_count FROM {table}").first()[0])

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements in a single transaction, which Spark's JDBC reader and writer cannot do."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.credentials)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    with closing(connection.createStatement()) as cursor:
                        cursor.execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def quoted(self, *names: str) -> str:
        """Return comma-separated column names, quoted as Spark quotes them when creating tables."""
        quote_char = (
            "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        )
        return ", ".join(f"{quote_char}{name}{quote_char}" for name in names)

    @property
    def _options(self) -> dict[str, str]:
        return {
            **self.credentials,
            "batchsize": str(JDBC_BATCH_SIZE),
            "fetchsize": str(JDBC_BATCH_SIZE),
        }

    def _write(
        self, table: str, df: DataFrame, mode: str, options: Mapping[str, str]
    ) -> None:
        df.repartition(self.connections).write.jdbc(
            self.url, table, mode, {**self._options, **options}
        )


def _embedded_url(spark: SparkSession) -> str:
    database_uri = urlsplit(paths.qualify_path(spark, scratch_dir(spark, "database")))
    if not is_local_mode(spark) or database_uri.scheme != "file":
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach."
        )
    return f"jdbc:derby:{unquote(database_uri.path)};create=true"
