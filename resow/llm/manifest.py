"""Merkle tree manifest: a root digest for a dataset and an inclusion proof for each row.

Every row is a leaf. Each group's leaves are ordered by id and hashed level by level up to the
group's subroot, and the subroots are hashed likewise up to the root. Digests are SHA-256 in
lowercase hex.

Leaf positions come from bitmap ranks, which avoids sorting groups. Each position maps to a block
and a slot within it. One shuffle fills the blocks' slot arrays, several levels are hashed within
each row, and the block roots become the nodes of the next tier. Proofs are propagated down block
by block.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql, aliased_columns
from resow.llm.bitmap_rank import with_positions
from resow.llm.documents import MAX_ID
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number
from resow.storage.files import Folder
from resow.storage.scratch import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum number of nodes per block, unless the arity is larger.
BLOCK_SLOTS = 64
BLOCK_KEY = ["group", "block"]


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with ``arity`` children per parent; the last parent on a level may have fewer."""

    arity: int

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("a run must hold at least two nodes")

    @property
    def depth(self) -> int:
        """The number of levels hashed within a block."""
        return max((n for n in range(1, 64) if self.arity**n <= BLOCK_SLOTS), default=1)

    @property
    def slots(self) -> int:
        return self.arity**self.depth

    def located(self, nodes: DataFrame) -> DataFrame:
        """Add ``block`` and ``slot`` columns derived from each node's ``position``."""
        location_exprs = {
            "block": f"position DIV {self.slots}",
            "slot": f"int(position % {self.slots})",
        }
        return nodes.select("*", *aliased_columns(location_exprs))

    def tiers(self, nodes: DataFrame) -> list[DataFrame]:
        """Build tiers of blocks, each from the previous tier's roots, until each group has one block.

        Each node has a ``digest`` and a ``position`` among the ``width`` nodes of its ``group``.
        """
        tiers = [staged(self._blocks(nodes))]
        max_width = tiers[0].agg(F.max("width")).first()[0] or 0
        while max_width > self.slots ** len(tiers):
            width = f"(width - 1) DIV {self.slots} + 1 AS width"
            block_roots = tiers[-1].selectExpr(
                "group", "block AS position", width, "top AS digest"
            )
            tiers.append(staged(self._blocks(block_roots)))
        return tiers

    def handed_down(
        self, tiers: Sequence[DataFrame], upper_tier: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Propagate proofs from the top tier, returning the lowest blocks with their ``above`` proof."""
        for tier in reversed(tiers[:-1]):
            proofs = self.proofs(upper_tier).selectExpr(
                "group", "position AS block", "proof AS above", *extra_columns
            )
            upper_tier = tier.join(proofs, BLOCK_KEY)
        return upper_tier

    def proofs(self, blocks: DataFrame) -> DataFrame:
        """Explode blocks into one row per node, with its ``position``, ``digest`` and ``proof``."""
        nodes = blocks.selectExpr("*", "posexplode(level0) AS (slot, digest)")
        return nodes.select(
            "*",
            *aliased_columns(position=f"block * {self.slots} + slot", proof=self.proof),
        )

    @property
    def proof(self) -> str:
        """SQL expression for the siblings ``before`` and ``after`` a block's ``slot`` at each level."""
        steps = []
        for level in range(self.depth):
            node_index = f"int(slot DIV {self.arity**level})"
            child_index = f"{node_index} % {self.arity}"
            before = (
                f"slice(level{level}, {node_index} - {child_index} + 1, {child_index})"
            )
            after = f"slice(level{level}, {node_index} + 2, {self.arity - 1} - {child_index})"
            steps.append(
                f"struct(concat_ws('', {before}) before, concat_ws('', {after}) after)"
            )
        return f"slice({array_sql(steps)}, 1, height) || above"

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Build each block's slot array (``level0``), upper levels, ``height`` and root (``top``)."""
        blocks = (
            self.located(nodes)
            .groupBy(*BLOCK_KEY, "width")
            .agg(
                *aliased_columns(
                    slots="map_from_entries(collect_list(struct(slot, digest)))"
                )
            )
            .withColumn(
                "top", F.expr("transform(sequence(0, size(slots) - 1), n -> slots[n])")
            )
            .drop("slots")
        )
        # Hash a level if it has multiple nodes across the whole group, not just within this block.
        hash_conditions = [
            f"width > {self.arity**level}" for level in range(self.depth)
        ]
        for level, is_hashed in enumerate(hash_conditions):
            child_column = f"level{level}"
            children = f"concat_ws('', slice({child_column}, first, {self.arity}))"
            starts = f"sequence(1, size({child_column}), {self.arity})"
            parents = f"IF({is_hashed}, transform({starts}, first -> sha2({children}, 256)), {child_column})"
            blocks = blocks.withColumnRenamed("top", child_column).select(
                "*", *aliased_columns(top=parents)
            )
        height = " + ".join(f"int({is_hashed})" for is_hashed in hash_conditions)
        return blocks.withColumns({"top": F.col("top")[0], "height": F.expr(height)})


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a dataset, which provides an inclusion proof for any row."""

    fields: Sequence[str]
    shape: TreeShape
    # Each row's ``doc_id`` and ``leaf``, and its ``position`` in its ``group``.
    entries: DataFrame
    # Leaf blocks, each with its ``subroot``, the ``root`` and its proof up to the root (``above``).
    blocks: DataFrame

    @property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        block = self.blocks.select("root").first()
        return block and block.root

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._proven(self.entries.drop("leaf")).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning the ``proofs`` columns and a result per row.

        ``folded_root`` is recomputed from the row's current values and the recorded siblings, and
        ``verified`` indicates whether it equals the root. Each row is matched to the first identical
        entry, falling back to the first entry with its id. For an unknown id, ``verified`` is false
        and the other computed columns are null.
        """
        input_leaves = _hash_leaves(docs, self.fields)
        first_entry = F.min(F.struct("group", "position"))
        by_id = self.entries.groupBy("id").agg(
            first_entry.alias("entry"), *aliased_columns(rows="count(*)")
        )
        matched = staged(input_leaves.join(by_id, "id", "left"))
        if not matched.filter("rows > 1").isEmpty():
            by_leaf = self.entries.groupBy("leaf").agg(first_entry.alias("same"))
            matched = Lookup.of_stored(staged(by_leaf)).join_to(matched, ["leaf"])
            matched = matched.withColumn("entry", F.coalesce("same", "entry"))
        with_proofs = self._proven(
            matched.selectExpr("doc_id", "leaf AS presented", "entry.*")
        )
        computed_root = fold(F.col("presented"), F.col("proof")).alias("folded_root")
        return with_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        ).withColumn("verified", F.expr("coalesce(folded_root = root, false)"))

    def save(self, folder: Folder) -> None:
        """Write the manifest to an empty folder. It cannot be loaded until the write completes."""
        self.entries.write.parquet((folder / "entries").path)
        self.blocks.write.parquet((folder / "blocks").path)
        metadata = {
            "fields": list(self.fields),
            "arity": self.shape.arity,
            "root": self.root,
        }
        folder.write_text("manifest.json", json.dumps(metadata))

    @classmethod
    def load(cls, folder: Folder) -> "Manifest":
        """Load a saved manifest from a folder."""
        metadata = json.loads(folder.read_text("manifest.json"))
        tables = (
            folder.spark.read.parquet((folder / name).path)
            for name in ("entries", "blocks")
        )
        return cls(metadata["fields"], TreeShape(metadata["arity"]), *tables)

    def _proven(self, entries: DataFrame) -> DataFrame:
        """Add each entry's leaf and proof, built after the join so each block is shuffled only once."""
        joined = self.shape.located(entries).join(
            self.blocks.hint("merge"), BLOCK_KEY, "left"
        )
        return joined.select(
            "*", *aliased_columns(leaf="level0[slot]", proof=self.shape.proof)
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    arity: int = 2,
) -> Manifest:
    """Build a manifest over ``fields``, with one subtree per value of the ``group_by`` column.

    A leaf is the digest of the concatenated fields, each encoded as its UTF-8 byte length, ':' and
    its text, or as '-' if null. Groups are sorted in byte order, nulls first. A group with a single
    leaf uses it as the subroot, and a tree with a single subroot uses it as the root.

    Every row is a leaf, including duplicates. Rows with the same id are ordered by leaf digest, and
    null ids sort last. Empty and null texts hash differently, and a very long text is hashed in
    full by one task. Other columns are ignored regardless of name. An empty table has no root.
    """
    shape = TreeShape(arity)
    group_key = F.coalesce(
        F.concat(F.lit("+"), F.col(group_by).cast("string")), F.lit("")
    )
    leaves = staged(_hash_leaves(docs, fields, group_key.alias("group")))
    entries = staged(with_positions(leaves, ties="leaf"))
    tiers = shape.tiers(entries.withColumnRenamed("leaf", "digest"))
    top_tier = tiers[-1].join(_build_top_tree(tiers[-1], shape), "group")
    blocks = shape.handed_down(tiers, top_tier, "subroot", "root")
    return Manifest(fields, shape, entries.drop("width"), staged(blocks))


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered from leaf to root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _hash_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    def encode_field(text: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    leaf = F.sha2(
        F.concat(*(encode_field(F.col(name).cast("string")) for name in fields)), 256
    )
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return docs.select("doc_id", key.alias("id"), leaf.alias("leaf"), *extra_columns)


def _build_top_tree(subroot_blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Build the tree over the subroots, returning each group's subroot, ``above`` proof and root."""
    ranked = with_row_number(
        subroot_blocks.selectExpr("group", "top AS subroot"), "turn", [], ["group"]
    )
    groups = staged(ranked.selectExpr("group", "subroot", "turn - 1 AS position"))
    nodes = groups.selectExpr(
        "'' AS group", "position", f"{groups.count()}L AS width", "subroot AS digest"
    )
    tiers = shape.tiers(nodes)
    top_tier = tiers[-1].selectExpr("*", "array() AS above", "top AS root")
    proofs = shape.proofs(shape.handed_down(tiers, top_tier, "root"))
    return groups.join(
        proofs.selectExpr("position", "proof AS above", "root"), "position"
    ).drop("position")
