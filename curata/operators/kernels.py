"""Vectorized per-user scoring over a small candidate pool, run inside Spark tasks.

Spark groups the per-user inputs (seen pool positions, integer genre weights)
by user and partitions the users; each task then scores a block of users
against the whole pool with NumPy, so users x pool pairs are never shuffled
or materialized as rows unless they are the requested output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curata.schemas import W_GENRE

# Users scored together in one NumPy block, at most.
BLOCK = 256
# Users x pool cells per block: keeps each block's dense arrays near 16 MB however large the pool.
BLOCK_CELLS = 2_000_000
# Scores are ranked on a 1e-9 grid, so scores within 1e-9 count as equal.
SCORE_GRID = 1e9


@dataclass
class PoolArrays:
    """The candidate pool in pool order (interaction_count desc, item_id asc)."""

    item_id: np.ndarray          # int64 [P]
    interaction_count: np.ndarray  # int64 [P]
    avg_rating: np.ndarray       # float64 [P]
    popularity: np.ndarray       # float64 [P]
    rating_score: np.ndarray     # float64 [P]
    base: np.ndarray             # float64 [P]: the user-independent part of the score
    genre_ids: np.ndarray        # int64 [E]: the genre entries of all titles, in pool order
    genre_counts: np.ndarray     # int64 [P]: how many of them each title has

    @property
    def size(self) -> int:
        return int(self.item_id.shape[0])


def list_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """(row index, value) pairs of a list column; NULL lists are empty."""
    col = batch.column(batch.schema.get_field_index(name))
    lengths = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(col).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    return rows, values


def _column(batch: pa.RecordBatch, name: str, fill=0) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(col, fill).to_numpy(zero_copy_only=False)


def baseline_block(pool: PoolArrays, n: int, seen_rows, seen_pos, g_rows, g_idx, g_w, total):
    """Scores, genre-match components and seen mask for n users against the pool."""
    p = pool.size
    seen = np.zeros((n, p), dtype=bool)
    seen[seen_rows, seen_pos] = True
    if len(pool.genre_ids) and len(g_rows):
        weights = np.zeros((n, int(pool.genre_ids.max()) + 1), dtype=np.float64)
        np.add.at(weights, (g_rows, g_idx), g_w.astype(np.float64))
        with_genres = np.flatnonzero(pool.genre_counts)
        starts = (np.cumsum(pool.genre_counts) - pool.genre_counts)[with_genres]
        num = np.zeros((n, p), dtype=np.float64)
        num[:, with_genres] = np.add.reduceat(weights[:, pool.genre_ids], starts, axis=1)
        denom = np.where(total > 0, total, 1).astype(np.float64)[:, None]
        gm = np.clip(num / denom, 0.0, 1.0)
        gm[total <= 0, :] = 0.0
    else:
        gm = np.zeros((n, p), dtype=np.float64)
    score = pool.base[None, :] + W_GENRE * gm
    return score, gm, seen


def rank_keys(score: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Sort keys: score on the 1e-9 grid descending, then pool order; seen items last."""
    p = score.shape[1]
    q = np.floor(score * SCORE_GRID + 0.5).astype(np.int64)
    key = -q * np.int64(p) + np.arange(p, dtype=np.int64)[None, :]
    key[seen] = np.iinfo(np.int64).max
    return key


def top_k_positions(key: np.ndarray, k: int) -> np.ndarray:
    """Per row, the positions of the k smallest keys in ascending key order."""
    p = key.shape[1]
    kk = min(k, p)
    if kk <= 0:
        return np.zeros((key.shape[0], 0), dtype=np.int64)
    part = np.argpartition(key, kk - 1, axis=1)[:, :kk] if kk < p else np.tile(np.arange(p), (key.shape[0], 1))
    order = np.argsort(np.take_along_axis(key, part, axis=1), axis=1, kind="stable")
    return np.take_along_axis(part, order, axis=1)


def block_size(pool_size: int) -> int:
    """Users per block: BLOCK, fewer for a large pool so a block's arrays stay bounded."""
    return max(1, min(BLOCK, BLOCK_CELLS // max(pool_size, 1)))


def user_blocks(batch: pa.RecordBatch, pool_size: int = 0):
    """Split an Arrow batch into blocks of block_size(pool_size) users."""
    size = block_size(pool_size)
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, min(size, batch.num_rows - start))


def own_ranks(block: pa.RecordBatch, ranks: int):
    """Which of the first ranks each user wants: up to the user's own `k`, where the block has that column."""
    if "k" not in block.schema.names:
        return True
    return np.arange(ranks)[None, :] < _column(block, "k")[:, None]


def profile_inputs(block: pa.RecordBatch):
    seen_rows, seen_pos = list_column(block, "seen_pos")
    g_rows, g_idx = list_column(block, "g_idx")
    _, g_w = list_column(block, "g_w")
    total = _column(block, "total")
    return seen_rows, seen_pos.astype(np.int64), g_rows, g_idx.astype(np.int64), g_w, total


def baseline_top_k(batches, pool: PoolArrays, k: int):
    """mapInArrow body: the k best unseen pool titles of each user, with score components."""
    for batch in batches:
        for block in user_blocks(batch, max(pool.size, len(pool.genre_ids))):
            n = block.num_rows
            users = _column(block, "user_id")
            score, gm, seen = baseline_block(pool, n, *profile_inputs(block))
            key = rank_keys(score, seen)
            top = top_k_positions(key, k)
            keep = np.take_along_axis(key, top, axis=1) != np.iinfo(np.int64).max
            rows, cols = np.nonzero(keep & own_ranks(block, keep.shape[1]))
            pos = top[rows, cols]
            yield pa.RecordBatch.from_pydict({
                "user_id": users[rows],
                "rank": (cols + 1).astype(np.int32),
                "item_id": pool.item_id[pos],
                "score": score[rows, pos],
                "popularity_score": pool.popularity[pos],
                "avg_rating_score": pool.rating_score[pos],
                "genre_match_score": gm[rows, pos],
                "interaction_count": pool.interaction_count[pos],
                "avg_rating": pool.avg_rating[pos],
            })


def baseline_candidates(batches, pool: PoolArrays):
    """mapInArrow body: every unseen pool title of each user with its genre-match component."""
    for batch in batches:
        for block in user_blocks(batch, max(pool.size, len(pool.genre_ids))):
            n = block.num_rows
            users = _column(block, "user_id")
            _, gm, seen = baseline_block(pool, n, *profile_inputs(block))
            rows, pos = np.nonzero(~seen)
            yield pa.RecordBatch.from_pydict({
                "user_id": users[rows],
                "item_id": pool.item_id[pos],
                "genre_match_score": gm[rows, pos],
            })


def unseen_titles(batches, item_id: np.ndarray):
    """mapInArrow body: every pool title that each user has not seen."""
    for batch in batches:
        for block in user_blocks(batch, len(item_id)):
            seen = np.zeros((block.num_rows, len(item_id)), dtype=bool)
            seen_rows, seen_pos = list_column(block, "seen_pos")
            seen[seen_rows, seen_pos.astype(np.int64)] = True
            rows, pos = np.nonzero(~seen)
            yield pa.RecordBatch.from_pydict({"user_id": _column(block, "user_id")[rows], "item_id": item_id[pos]})
