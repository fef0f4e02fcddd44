"""A synthesizer for tables of any columns.

Each column is modelled by its detected type: numbers by their quantiles,
dates as numbers of the coarsest unit that holds them all (days, seconds or
microseconds after the earliest), and strings, booleans and whole numbers of
few values as categories. The coded table goes to the copula synthesizer, and
its samples are turned back into the columns' own types. With a label, the
columns are modelled for each of its values.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.functions.columns import clean_missing, col, literal_array
from twinrows.operators.metadata import column_types, detect_metadata
from twinrows.operators.synthesizer import CopulaSynthesizer

DAY, SECOND = 86_400_000_000, 1_000_000
# Categories that a model may hold for one column; a column with more is a key or free text.
MAX_CATEGORIES = 100_000
_CLASS = "_class"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _microseconds(value: Column, kind: T.DataType) -> Column:
    """Microseconds since 1970; wall-clock time without a zone does not depend on the session's."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value)
    days = F.datediff(value.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * DAY
    if isinstance(kind, T.DateType):
        return days
    clock = (F.hour(value) * 60 + F.minute(value)).cast("long") * 60 * SECOND
    return days + clock + (F.extract(F.lit("SECOND"), value) * SECOND).cast("long")


def _moment(micros: Column, kind: T.DataType) -> Column:
    """The inverse of ``_microseconds``."""
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(micros)
    days = F.floor(micros / DAY).cast("int")
    if isinstance(kind, T.DateType):
        return F.date_add(F.lit("1970-01-01").cast("date"), days)
    seconds = (F.pmod(micros, F.lit(DAY)).cast("decimal(18,6)") / SECOND).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)


@dataclass
class TableSynthesizer:
    """Fit on any flat table and sample rows of the same columns and types.

    ``keys`` are never modelled. ``label`` names a column of few values for
    each of which the others are modelled; rows where it is NULL are then not
    used. ``types`` sets column types by hand (``categorical``, ``numerical``
    or ``datetime``) where detection is not wanted.
    """

    keys: Sequence[str] = ()
    label: str | None = None
    seed: int = 42
    types: dict[str, str] = field(default_factory=dict)
    # Fitted state.
    schema: T.StructType | None = None
    units: dict[str, tuple[int, int]] = field(default_factory=dict)  # date column: (unit, earliest), in microseconds
    labels: list[str] = field(default_factory=list)
    model: CopulaSynthesizer | None = None

    def fit(self, df: DataFrame) -> TableSynthesizer:
        """Fit on all rows; NaN counts as missing. Nested and binary columns must be keys or be left out."""
        columns = [c for c in df.columns if c not in set(self.keys)]
        data = clean_missing(df.select(*[col(c) for c in columns]))
        self.schema = data.schema
        for f in self.schema:
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
                raise ValueError(f"column {f.name} is neither a number, a date nor a string: name it as a key or leave it out")
        if self.label is not None:
            data = data.where(col(self.label).isNotNull())
        metadata = detect_metadata(data).cache()
        try:
            self.types = column_types(metadata) | self.types | ({self.label: "categorical"} if self.label else {})
            sizes = {r["column_name"]: r["n_distinct"] for r in metadata.collect()}
        finally:
            metadata.unpersist()
        for name in columns:
            if self.types[name] == "categorical" and sizes[name] > MAX_CATEGORIES:
                raise ValueError(f"column {name} has {sizes[name]} different strings: name it as a key or leave it out")
        self._fit_units(data)
        if self.label is not None:
            self.labels = sorted(r[0] for r in data.select(col(self.label).cast("string")).distinct().collect())
        features = [c for c in columns if c != self.label]
        self.model = CopulaSynthesizer(
            numeric=[c for c in features if self.types[c] != "categorical"],
            categorical=[c for c in features if self.types[c] == "categorical"],
            label=_CLASS,
            seed=self.seed,
        )
        self.model.fit(self._coded(data))
        return self

    def _fit_units(self, data: DataFrame) -> None:
        dates = [f for f in self.schema if self.types[f.name] == "datetime"]
        if not dates:
            return
        found = []
        for i, f in enumerate(dates):
            micros = _microseconds(col(f.name), f.dataType)
            found += [F.min(micros).alias(f"min{i}"), *(F.bool_and(micros % unit == 0).alias(f"{name}{i}") for name, unit in (("day", DAY), ("second", SECOND)))]
        row = data.agg(*found).first()
        for i, f in enumerate(dates):
            self.units[f.name] = (DAY if row[f"day{i}"] else SECOND if row[f"second{i}"] else 1, row[f"min{i}"] or 0)

    def _coded(self, data: DataFrame) -> DataFrame:
        def code(f: T.StructField) -> Column:
            if f.name in self.units:
                unit, earliest = self.units[f.name]
                return ((_microseconds(col(f.name), f.dataType) - earliest) / unit).cast("double")
            return col(f.name).cast("string" if self.types[f.name] == "categorical" else "double")

        label = F.lit(0) if self.label is None else (F.array_position(literal_array(self.labels), col(self.label).cast("string")) - 1).cast("int")
        return data.select(*[code(f).alias(f.name) for f in self.schema if f.name != self.label], label.alias(_CLASS))

    def _restored(self, rows: DataFrame) -> DataFrame:
        def value(f: T.StructField) -> Column:
            if f.name == self.label:
                return F.get(literal_array(self.labels), F.col(_CLASS)).cast(f.dataType)
            if f.name in self.units:
                unit, earliest = self.units[f.name]
                return _moment(F.round(col(f.name)).cast("long") * unit + earliest, f.dataType)
            return col(f.name).cast(f.dataType)

        return rows.select("synth_id", *[value(f).alias(f.name) for f in self.schema])

    def sample(self, spark: SparkSession, n: int, seed: int | None = None) -> DataFrame:
        """Exactly n rows with ``synth_id`` 0 to n - 1, labels in the fitted proportions; equal under any partitioning."""
        return self._restored(self.model.sample(spark, n, seed))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as data under ``path``, replacing old content."""
        self.model.save(spark, f"{path}/copula")
        state = {k: v for k, v in asdict(self).items() if k not in ("schema", "model")} | {"keys": list(self.keys), "schema": self.schema.json()}
        spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/columns")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TableSynthesizer:
        """Read a model written by :meth:`save`."""
        state = json.loads(spark.read.text(f"{path}/columns").first()[0])
        state["schema"] = T.StructType.fromJson(json.loads(state["schema"]))
        state["units"] = {name: tuple(unit) for name, unit in state["units"].items()}
        return cls(**state, model=CopulaSynthesizer.load(spark, f"{path}/copula"))
