"""Plain Python reference implementations of the LLM data operators."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import xxhash

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def smallest_reachable(ids, adjacency):
    """Return the minimum non-null id in each row's connected component, given a Boolean adjacency matrix."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            members, stack = {start}, [start]
            while stack:
                unvisited = (
                    set(np.flatnonzero(adjacency[stack.pop()]).tolist()) - members
                )
                members |= unvisited
                stack += unvisited
            min_ids |= dict.fromkeys(
                members,
                min(
                    (ids[row] for row in members if ids[row] is not None), default=None
                ),
            )
    return [min_ids[row] for row in range(len(ids))]


def simhash(text):
    tokens = words(text)
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def simhash_groups(rows):
    """Return (doc_id, unsigned fingerprint, component_id) for each (doc_id, text)."""
    ids = [row[0] for row in rows]
    hashes = np.array([simhash(text) for _, text in rows], np.uint64)
    return list(
        zip(
            ids,
            hashes.tolist(),
            smallest_reachable(ids, np.bitwise_count(hashes[:, None] ^ hashes) <= 2),
        )
    )


def contamination(text, benchmark_items, ngram_size=10):
    """Return the word count, the contaminated word positions and the sorted ids of the matching benchmark items."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ids_by_ngram = {}
    tokens = words(text, pattern)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_tokens = words(item_text, pattern)
        for start in range(
            max(len(item_tokens) - ngram_size + 1, 1) if item_tokens else 0
        ):
            ids_by_ngram.setdefault(
                tuple(item_tokens[start : start + ngram_size]), set()
            ).add(item_id)
    for n in set(map(len, ids_by_ngram)):
        for start in range(len(tokens) - n + 1):
            if item_ids := ids_by_ngram.get(tuple(tokens[start : start + n])):
                matched_positions |= set(range(start, start + n))
                matched_ids |= item_ids
    return len(tokens), sorted(matched_positions), sorted(matched_ids - {None})


def unigram_scores(training_texts, texts):
    """Return (n_tokens, n_known, base_score) for each text."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_per_text = (
        [counts[token] for token in [*words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 0.5) / smoothed_total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def vector_groups(rows, threshold=0.95):
    """Deduplicate by cosine similarity, returning (vec_id, n_links, component_id, kept) per (vec_id, embedding)."""
    ids = [row[0] for row in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    vectors = [np.array(vector or [], np.float32).astype(float) for _, vector in rows]
    valid_rows = [
        row
        for row, vector in enumerate(vectors)
        if vector.any() and np.isfinite(vector).all()
    ]
    for n_dims in {len(vectors[row]) for row in valid_rows}:
        same_dim_rows = [row for row in valid_rows if len(vectors[row]) == n_dims]
        matrix = np.array([vectors[row] for row in same_dim_rows])
        norms = np.linalg.norm(matrix, axis=1)
        adjacency[np.ix_(same_dim_rows, same_dim_rows)] = (
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        )
    np.fill_diagonal(adjacency, False)
    groups = zip(
        ids, adjacency.sum(axis=1).tolist(), smallest_reachable(ids, adjacency)
    )
    return [
        (vec_id, n_links, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, n_links, min_id in groups
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf_hash(doc):
    values = [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(leaves, arity):
    """Return the root hash and each leaf's inclusion proof as the (left, right) siblings at every level."""
    nodes, proofs, stride = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for position, proof in enumerate(proofs):
            group_idx, offset = divmod(position // stride, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, stride = [sha256("".join(group)) for group in groups], stride * arity
    return nodes[0], proofs


def merkle_manifest(docs, arity=3):
    """Return (doc_id, source, position, leaf, subroot, root, proof) for each document dictionary."""
    sources = sorted(
        {doc["source"] for doc in docs},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    entries_per_source = [
        sorted(
            (doc["doc_id"] is None, doc["doc_id"], merkle_leaf_hash(doc))
            for doc in docs
            if doc["source"] == source
        )
        for source in sources
    ]
    trees = [
        merkle_tree([leaf for _, _, leaf in entries], arity)
        for entries in entries_per_source
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, entries, (subroot, proofs), subroot_proof in zip(
            sources, entries_per_source, trees, subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(entries)
    ]


def quality_score(text, weights):
    """Score text by logistic regression on the square roots of hashed unigram and bigram relative frequencies."""
    punctuation = re.escape(string.punctuation)
    hash_bits = (len(weights) - 1).bit_length() - 1
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text or "")
    unigrams = [xxhash.xxh64_intdigest(token.encode()) for token in tokens]
    multiplier = 0x9E3779B97F4A7C15
    bigrams = [
        (a * multiplier ^ b) * multiplier % 2**64
        for a, b in zip(unigrams, unigrams[1:])
    ]
    feature_counts = Counter(
        (
            n - 1
            if position >= n and ngram == ngrams[position - n]
            else ngram >> 64 - hash_bits
        )
        for n, ngrams in ((1, unigrams), (2, bigrams))
        for position, ngram in enumerate(ngrams)
    )
    total = feature_counts.total()
    margin = weights[-1] + sum(
        weights[feature] * math.sqrt(count / total)
        for feature, count in feature_counts.items()
    )
    return 1 / (1 + math.exp(-margin))
