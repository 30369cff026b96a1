"""Encode contact flags as model features. Dirty text can make their cardinality very high.

Flags are either multi-hot encoded, one feature per flag, or hashed into a fixed number of features.
"""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from resow.functions.sql import aliased_columns
from resow.operators.packing import FLAGS
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number
from resow.sources.tables import create_local_df
from resow.storage.files import Folder
from resow.storage.scratch import materialize

FLAGS_SCHEMA = "flag string, place int"
FLAGS_FILE = "flags.json"
FLAG_VECTOR_COLUMN = "marks"


def count_flags(df: DataFrame) -> DataFrame:
    """Return each distinct ``flag`` with its ``row_count``."""
    exploded_df = df.select(F.explode(FLAGS).alias("flag"))
    return exploded_df.groupBy("flag").agg(*aliased_columns(row_count="count(*)"))


@dataclass(frozen=True)
class KnownFlags:
    """Multi-hot encoder with one feature per flag seen in training. Unseen flags are ignored."""

    # The vocabulary: each ``flag`` with its zero-based index (``place``).
    table: DataFrame
    count: int
    # Measured size of the table in bytes.
    size: int

    @classmethod
    def fit(cls, df: DataFrame) -> "KnownFlags":
        """Build a vocabulary of all flags in ``df``, sorted by name."""
        flag_lookup = Lookup.of(count_flags(df))
        if flag_lookup.is_small:
            names = sorted(row.flag for row in flag_lookup.table.collect())
            return cls.listed(df.sparkSession, names, flag_lookup.size)
        ranked_df = with_row_number(flag_lookup.table, "rank", [], ["flag"])
        vocabulary_df = materialize(
            ranked_df.selectExpr("flag", "int(rank - 1) AS place")
        )
        return cls(vocabulary_df, vocabulary_df.count(), flag_lookup.size)

    @classmethod
    def listed(cls, spark: SparkSession, names: list[str], size: int) -> "KnownFlags":
        """Create an encoder from a vocabulary small enough to fit on the driver."""
        return cls(
            create_local_df(spark, zip(names, count()), FLAGS_SCHEMA), len(names), size
        )

    def with_known(self, df: DataFrame) -> DataFrame:
        """Add a ``known`` column with the ``place`` and ``flag`` of each row's in-vocabulary flags.

        Only the distinct flag arrays are exploded, which avoids re-aggregating the wide rows.
        """
        exploded_df = df.select(FLAGS).distinct().withColumn("flag", F.explode(FLAGS))
        known_flags = F.sort_array(F.collect_set(F.struct("place", "flag"))).alias(
            "known"
        )
        known_df = (
            self._lookup.join_to(exploded_df, ["flag"], "inner")
            .groupBy(FLAGS)
            .agg(known_flags)
        )
        joined_df = Lookup.of(known_df).join_to(df, [FLAGS])
        return joined_df.withColumn("known", F.coalesce("known", F.array()))

    def with_marks(self, df: DataFrame) -> DataFrame:
        """Add ``marks``, a sparse vector with a 1 at the index of each known flag."""
        if self._lookup.is_small:
            vectorizer = CountVectorizerModel.from_vocabulary(
                self._names, FLAGS, FLAG_VECTOR_COLUMN, binary=True
            )
            return vectorizer.transform(df)
        # JSON is the only way to build a sparse vector without a local vocabulary or a Python UDF.
        sparse_sql = f"""struct(0 AS type, {self.count} AS size, known.place AS indices,
                            array_repeat(1D, size(known)) AS values)"""
        vector_json = F.expr(f"to_json(struct({sparse_sql} AS {FLAG_VECTOR_COLUMN}))")
        flag_vector = F.from_json(
            vector_json, StructType().add(FLAG_VECTOR_COLUMN, VectorUDT())
        )[FLAG_VECTOR_COLUMN]
        sized_vector = flag_vector.alias(
            FLAG_VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": self.count}}
        )
        return self.with_known(df).select(*df.columns, sized_vector)

    def save(self, folder: Folder) -> None:
        """Save the encoder in the format read by ``load_flags``."""
        if self._lookup.is_small:
            folder.write_text(
                FLAGS_FILE, json.dumps({"names": self._names, "size": self.size})
            )
        else:
            _save_table(folder, self.table, count=self.count, size=self.size)

    @property
    def _lookup(self) -> Lookup:
        return Lookup(self.table, self.size)

    @cached_property
    def _names(self) -> list[str]:
        return [
            row.flag for row in sorted(self.table.collect(), key=lambda row: row.place)
        ]


@dataclass(frozen=True)
class HashedFlags:
    """Feature-hashing encoder with a fixed number of slots, each 1 if any flag hashes to it.

    Fitting uses the same memory regardless of flag cardinality, no flag is dropped, and scoring
    needs no vocabulary. The trade-off is that colliding flags are indistinguishable.
    """

    # Each slot (``place``) used in training, labelled in ``flag`` with its most frequent flag.
    table: DataFrame
    count: int

    @classmethod
    def fit(cls, df: DataFrame, num_slots: int) -> "HashedFlags":
        """Label each slot with its most frequent flag. A ``+2`` suffix means two others share it."""
        label_sql = "min(struct(-row_count, flag)).flag || IF(count(*) > 1, ' +' || (count(*) - 1), '')"
        labels_df = (
            with_hash_slots(count_flags(df), num_slots)
            .groupBy("slot")
            .agg(*aliased_columns(flag=label_sql))
        )
        return cls(
            materialize(labels_df.selectExpr("flag", "slot AS place")), num_slots
        )

    def with_marks(self, df: DataFrame) -> DataFrame:
        """Add ``marks``, a sparse vector with a 1 in the hash slot of each flag."""
        return _build_hasher(self.count).transform(df)

    def save(self, folder: Folder) -> None:
        """Save the encoder in the format read by ``load_flags``."""
        _save_table(folder, self.table, slots=self.count)


def with_hash_slots(flags_df: DataFrame, num_slots: int) -> DataFrame:
    """Hash each row's ``flag`` into one of ``num_slots`` slots and add it as ``slot``."""
    hashed_df = _build_hasher(num_slots).transform(
        flags_df.withColumn(FLAGS, F.array("flag"))
    )
    return hashed_df.select(
        *flags_df.columns, F.unwrap_udt(FLAG_VECTOR_COLUMN)["indices"][0].alias("slot")
    )


def slot_collisions(counts_df: DataFrame, num_slots: int) -> DataFrame:
    """Return each flag's ``slot``, that slot's flag count, and the flag's share of its rows."""
    hashed_df = materialize(with_hash_slots(counts_df, num_slots))
    totals_df = hashed_df.groupBy("slot").agg(
        *aliased_columns(slot_flags="count(*)", slot_rows="sum(row_count)")
    )
    return (
        Lookup.of(totals_df)
        .join_to(hashed_df, ["slot"])
        .selectExpr(
            "flag",
            "row_count",
            "slot",
            "slot_flags",
            "row_count / slot_rows AS slot_share",
        )
    )


def load_flags(folder: Folder) -> KnownFlags | HashedFlags:
    """Load the flag encoder saved in ``folder`` without triggering a Spark job."""
    metadata = json.loads(folder.read_text(FLAGS_FILE))
    if "names" in metadata:
        return KnownFlags.listed(folder.spark, **metadata)
    flags_df = folder.spark.read.schema(FLAGS_SCHEMA).parquet((folder / "flags").path)
    if "slots" in metadata:
        return HashedFlags(flags_df, metadata["slots"])
    return KnownFlags(flags_df, **metadata)


def _save_table(folder: Folder, flags_df: DataFrame, **metadata: int) -> None:
    flags_df.write.parquet((folder / "flags").path)
    folder.write_text(FLAGS_FILE, json.dumps(metadata))


def _build_hasher(num_slots: int) -> HashingTF:
    return HashingTF(
        inputCol=FLAGS, outputCol=FLAG_VECTOR_COLUMN, numFeatures=num_slots, binary=True
    )
