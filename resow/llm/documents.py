"""Document identity and column passthrough rules shared by all operators.

* A document is identified by ``doc_id`` and ``text``. Rows that match on both get the same result.
* Documents are ordered by ``doc_id`` (nulls last), then by a hash of the text.
* Null text is treated as empty. Operators that rewrite text preserve the null.
* Other columns pass through unchanged, regardless of name, except that an operator's output
  column replaces an input column of the same name.
* An empty input produces an empty result with the full output schema.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.scaling.lookup import Lookup
from resow.storage.scratch import staged

DOC_KEY = ["id", "variant"]
MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Documents:
    """Input rows with ``DOC_KEY`` added and passthrough columns renamed to avoid collisions."""

    rows: DataFrame
    # Maps each input column's internal name to its original name.
    given: dict[str, str]

    @classmethod
    def of(cls, docs: DataFrame) -> "Documents":
        """Wrap a DataFrame that has an integer ``doc_id`` column and a ``text`` column."""
        original_names = {
            name if name in ("doc_id", "text") else f"given_{position}": name
            for position, name in enumerate(docs.columns)
        }
        key_columns = {
            "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
            "variant": F.xxhash64(text_or_empty()),
        }
        return cls(docs.toDF(*original_names).withColumns(key_columns), original_names)

    @property
    def texts(self) -> DataFrame:
        """The key columns and the text, with null text replaced by an empty string."""
        return self.rows.select(*DOC_KEY, text_or_empty().alias("text"))

    def column(self, name: str) -> Column:
        """Look up an input column by its original name."""
        for internal_name, original_name in self.given.items():
            if original_name.lower() == name:
                return F.col(internal_name)
        raise ValueError(f"the documents need a column {name!r}")

    def keyed_by_id(self) -> "Documents":
        """Return a copy with a constant ``variant`` to reduce shuffle cost. Requires unique ids."""
        return replace(
            self, rows=self.rows.withColumn("variant", F.lit(0).cast("long"))
        )

    def joined(self, results: DataFrame) -> DataFrame:
        """Eagerly materialise ``results`` (at most one row per key) and left join the rows to it."""
        return Lookup.of_stored(staged(results)).join_to(self.rows, DOC_KEY)

    def result(self, rows: DataFrame, **outputs: Column) -> DataFrame:
        """Restore the original columns from ``rows``, with ``outputs`` replacing or following them."""
        columns = [
            (
                outputs.pop(name.lower()).alias(name.lower())
                if name.lower() in outputs
                else F.col(internal_name).alias(name)
            )
            for internal_name, name in self.given.items()
        ]
        return rows.select(
            *columns, *(value.alias(name) for name, value in outputs.items())
        )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))
