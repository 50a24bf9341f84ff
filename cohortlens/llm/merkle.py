"""A tamper-evident corpus manifest with a single root hash and a short inclusion proof for each document.

Each source has a Merkle tree over its documents, and the sources' subroots are the leaves of a top-level tree. Digests
are lowercase hexadecimal SHA-256 strings, and a parent is the digest of its children's concatenated digests.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import columns
from cohortlens.operators.running import RunningSum, with_running_sums
from cohortlens.runtime import materialize

# Trees are built bottom-up in blocks of at most this many nodes, so a source of any size is distributed across tasks.
BLOCK_NODES = 4096

MANIFEST_COLUMNS = ["doc_id", "source", "position", "leaf", "subroot", "root", "proof"]


def leaf_digest(text: Column | str = "text") -> Column:
    """Return the digest of a row's `doc_id`, `source`, `lang`, `n_chars` and `text`.

    A null field is serialized as '-' and any other as its UTF-8 byte length, a colon and its value, so distinct rows
    never have the same serialization.
    """
    fields = [
        *columns(["doc_id", "source", "lang", "n_chars"]),
        F.col(text) if isinstance(text, str) else text,
    ]
    values = [field.cast("string") for field in fields]
    serialized = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in serialized)), 256
    )


def build_manifest(
    docs: DataFrame, arity: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document with the `MANIFEST_COLUMNS` and the input columns named in `keep`.

    Within a source, leaves are assigned a `position` in `doc_id` order. Each group of `arity` consecutive nodes (the
    last may be smaller) is hashed into a parent until only the `subroot` remains. The subroots, sorted bytewise by
    source, are combined into the `root` in the same way. The `proof` has one step per level from leaf to root, holding
    the concatenated `left` and `right` sibling digests.

    Null fields are hashed as nulls, the null source sorts first, and null IDs sort last. Rows with the same ID are
    ordered by leaf digest, and each duplicate row gets its own leaf. Empty input gives an empty manifest. Text of any
    length is hashed in full on the map side and never shuffled. Extra columns are ignored, and names in `keep` must not
    collide with the manifest columns.
    """
    if arity < 2 or {name.lower() for name in keep} & set(MANIFEST_COLUMNS):
        raise ValueError(
            f"arity must be at least 2, and no kept column may be one of {MANIFEST_COLUMNS}"
        )
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("tree")
    entry = F.struct("doc_id", *columns(keep)).alias("entry")
    leaves = materialize(
        docs.select(tree, "doc_id", leaf_digest().alias("node"), entry)
    )
    n_trees, max_width = (
        leaves.groupBy("tree").count().agg(F.count("*"), F.max("count")).first()
    )

    def init_root_proof(root: DataFrame) -> DataFrame:
        return root.selectExpr(
            "*",
            "CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>) proof",
            "node AS root",
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        indexed = _placed(
            subroots.selectExpr("'' AS tree", "tree AS own_tree", "node"), ["own_tree"]
        )
        proofs = _build_proofs(indexed, n_trees, arity, init_root_proof)
        return proofs.selectExpr(
            "own_tree AS tree", "0L AS position", "proof", "node AS subroot", "root"
        )

    manifest = _build_proofs(
        _placed(leaves, ["doc_id", "node"]), max_width or 0, arity, build_subroot_proofs
    )
    return manifest.select(
        "doc_id",
        F.expr("if(tree = '', NULL, substring(tree, 2)) AS source"),
        "position",
        F.col("node").alias("leaf"),
        *MANIFEST_COLUMNS[4:],
        *(F.col("entry")[name].alias(name) for name in keep),
    )


def concat_sibling_digests(proof: Column | str = "proof") -> Column:
    """Concatenate all digests in a proof, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


def verify_proofs(proofs: DataFrame, leaf: Column | str) -> DataFrame:
    """Recompute the root from `leaf` and `proof` as `folded_root`, and set `verified` if it matches `root`.

    Pass the `leaf_digest` of the document as received. A row with a null leaf, proof or root fails verification.
    """
    computed_root = F.aggregate(
        "proof",
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )
    with_root = proofs.withColumn("folded_root", computed_root)
    return with_root.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def _placed(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's `position` in its `tree`, and the `width` of that tree."""
    row_index = RunningSum(
        "position", F.lit(1), order_by, ["tree"], initial=-1, total_name="width"
    )
    return materialize(with_running_sums(nodes, row_index))


def _build_proofs(
    nodes: DataFrame,
    max_width: int,
    arity: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add each node's `proof`. `finalize` adds the remaining steps to each tree root, and columns to propagate down."""
    n_levels = 1
    while arity**n_levels < max_width and arity ** (n_levels + 1) <= BLOCK_NODES:
        n_levels += 1
    block_size = arity**n_levels
    blocks = _build_block_levels(
        nodes.withColumn("block", F.expr(f"position div {block_size}")), arity, n_levels
    )
    block_roots = blocks.filter(f"position % {block_size} = 0").selectExpr(
        "tree",
        "block AS position",
        f"(width + {block_size - 1}) div {block_size} AS width",
        "ancestor AS node",
    )
    block_roots = materialize(block_roots)
    upper_proofs = (
        finalize(block_roots)
        if max_width <= block_size
        else _build_proofs(block_roots, -(-max_width // block_size), arity, finalize)
    )
    upper_proofs = upper_proofs.drop("width", "node").withColumnsRenamed(
        {"position": "block", "proof": "upper_proof"}
    )
    joined = blocks.join(upper_proofs.hint("merge"), ["tree", "block"])
    return joined.withColumn("proof", F.concat("proof", "upper_proof")).drop(
        "block", "ancestor", "upper_proof"
    )


def _build_block_levels(nodes: DataFrame, arity: int, n_levels: int) -> DataFrame:
    """Build `n_levels` levels with one shuffle and one sort. Each block's first row holds its root in `ancestor`.

    At every level, a node is stored in the row of its first descendant, so its siblings are at fixed offsets.
    """
    block_window = Window.partitionBy("tree", "block").orderBy("position")
    df = nodes.withColumn("ancestor", F.col("node"))
    for level in range(n_levels):
        stride = arity**level
        index = F.expr(f"position div {stride}")
        n_nodes = F.expr(f"(width + {stride - 1}) div {stride}")
        child_index = index % arity
        n_children = F.least(F.lit(arity), n_nodes - index + child_index)
        left_siblings = [
            F.when(
                child_index >= offset,
                F.lag("ancestor", offset * stride).over(block_window),
            )
            for offset in range(1, arity)
        ]
        right_siblings = [
            F.when(
                child_index + offset < n_children,
                F.lead("ancestor", offset * stride).over(block_window),
            )
            for offset in range(1, arity)
        ]
        step = F.struct(
            F.concat_ws("", *reversed(left_siblings)).alias("left"),
            F.concat_ws("", *right_siblings).alias("right"),
        )
        df = df.withColumn(
            f"step_{level}", F.when(F.isnotnull("ancestor") & (n_nodes > 1), step)
        )
        parent = F.sha2(F.concat("ancestor", f"step_{level}.right"), 256)
        df = df.withColumn(
            "ancestor",
            F.when(n_nodes == 1, F.col("ancestor")).when(child_index == 0, parent),
        )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    steps = [
        F.last(f"step_{level}", ignorenulls=True).over(running_window)
        for level in range(n_levels)
    ]
    return df.select(
        *nodes.columns, "ancestor", F.array_compact(F.array(*steps)).alias("proof")
    )
