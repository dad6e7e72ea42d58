"""Reading extracts and lookups stored as Parquet tables.

A folder holds one ``<name>.parquet`` table per extract and lookup. Each
read checks the stored columns against the declared schema, failing with
every absent column named, then projects and casts to the declared types.
Null tokens are applied to text columns unless the raw export is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from rosterkit.functions.sql import ident
from rosterkit.functions.text import null_tokens_sql
from rosterkit.operators.joins import require_unique_key
from rosterkit.operators.schema import require_columns
from rosterkit.sources.files import fingerprint
from rosterkit.sources.schemas import SCHEMAS

# By path: the fingerprint of a table's files with the schema found in them, and that of a
# lookup whose keys were checked. Both cost a Spark job and hold until a file changes.
_schemas: dict[str, tuple[str | None, StructType]] = {}
_unique: dict[str, str | None] = {}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, clean: bool = True) -> DataFrame:
    """Projects ``df`` onto a declared schema.

    Fails naming every declared column that is absent. With ``clean``,
    text that is a null token becomes null; other text keeps its bytes.
    """
    require_columns(df, schema.fieldNames())
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        x = ident(field.name)
        if stored[field.name] != field.dataType:
            x = f"CAST({x} AS {field.dataType.simpleString()})"
        if clean and isinstance(field.dataType, StringType):
            x = null_tokens_sql(x)
        cols.append(f"{x} AS {ident(field.name)}")
    return df.selectExpr(*cols)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored; its schema is looked up again only after its files changed."""
    now = fingerprint(spark, path)
    known = _schemas.get(path)
    if known and now and known[0] == now:
        return spark.read.schema(known[1]).parquet(path)
    df = spark.read.parquet(path)
    _schemas[path] = now, df.schema
    return df


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    clean: bool = True,
    schema: StructType | None = None,
) -> DataFrame:
    """Reads one stored extract or lookup with its declared schema."""
    schema = schema or SCHEMAS[name]
    return conform(read_stored(spark, table_path(folder, name)), schema, clean=clean)


class Extracts:
    """The extracts and lookups of one export folder, read on demand.

    Reads are lazy Spark plans, so asking for a table twice costs nothing
    until an action runs; a job that needs several tables simply asks for
    them by name. Every job lists
    the folder's files anew, so it sees whatever has been exported since.
    """

    def __init__(self, spark: SparkSession, folder: str, clean: bool = True):
        self.spark = spark
        self.folder = folder
        self.clean = clean
        self._tables: dict[tuple[str, bool], DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Extracts:
        return cls(spark, folder)

    def _get(self, name: str, clean: bool) -> DataFrame:
        key = (name, clean)
        if key not in self._tables:
            self._tables[key] = conform(self.stored(name), SCHEMAS[name], clean=clean)
        return self._tables[key]

    def __getitem__(self, name: str) -> DataFrame:
        return self._get(name, self.clean)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with declared types but no null tokens."""
        return self._get(name, False)

    def stored(self, name: str) -> DataFrame:
        """The table exactly as stored, with its stored types."""
        key = (name, None)
        if key not in self._tables:
            self._tables[key] = read_stored(self.spark, self.path(name))
        return self._tables[key]

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def lookup(self, name: str) -> DataFrame:
        """A lookup whose first column holds no value twice; a repeated one fails here."""
        path, table = self.path(name), self[name]
        now = fingerprint(self.spark, path)
        if now is None or _unique.get(path) != now:
            require_unique_key(table, table.columns[0])
            _unique[path] = now
        return table
