"""Mixing a corpus to target shares of sources, languages and topics.

Tokens are summed per combination of categories, and iterative proportional
fitting rakes these sums until each category's marginal meets its target. The
ratio of raked to actual tokens is a combination's weight, and documents are
sampled with probabilities in proportion to it.

No combination can give more than it has. One that is used up stays at that while
the others are raked on, so a rare combination does not hold back the rest. The
sample is as large as the targets allow, but never below a wanted share of all
tokens: a category too small for that gives all it has, and the others of its
dimension share what is missing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


Targets = dict[str, dict[str, float]]


#: The least share of all tokens to sample.
LEAST_KEPT = 0.25


def _within(wanted: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Wanted shares, with what is above a limit dealt to the others in proportion."""
    full, out = np.zeros(len(wanted), bool), wanted
    for _ in wanted:
        over = ~full & (out > limit * (1 + 1e-12))
        if not over.any():
            break
        full |= over
        others = np.where(full, 0, wanted)
        out = np.where(full, limit, others / max(others.sum(), 1e-300) * max(wanted.sum() - limit[full].sum(), 0))
    return out


def _factors(free: np.ndarray, most: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each row the factor at which ``minimum(factor * free, most)`` sums to ``wanted``."""
    full_at = np.divide(most, free, out=np.zeros_like(free), where=free > 0)
    order = np.argsort(full_at, axis=1)
    full_at, free, most = (np.take_along_axis(x, order, 1) for x in (full_at, free, most))
    full = np.cumsum(most, 1) - most
    left = np.cumsum(free[:, ::-1], 1)[:, ::-1]
    reached = full + full_at * left >= wanted[:, None] * (1 - 1e-12)
    k, row = reached.argmax(1), np.arange(len(free))
    factor = np.divide(wanted - full[row, k], left[row, k], out=np.zeros(len(free)), where=left[row, k] > 0)
    return np.where(reached.any(1), factor, full_at[:, -1])


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 1000, tolerance: float = 1e-9, kept: float = 1e-9) -> np.ndarray:
    """Scale an n-way table until its marginals are the targets' shares.

    The table is a sample of the share ``kept`` of all tokens, in which no cell has
    more than its tokens. Categories without tokens have nothing to give, and small
    ones no more than they have; the rest of their share goes to the others of
    their dimension.
    """
    table = free = tokens / max(tokens.sum(), 1e-300)
    most = table / kept
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            rest = tuple(a for a in range(table.ndim) if a != axis)
            now, limit = table.sum(rest), most.sum(rest)
            wanted = np.where(limit > 0, target, 0)
            wanted = _within(wanted / max(wanted.sum(), 1e-300), limit)
            worst = max(worst, float(np.abs(wanted - now).max()))
            rows = lambda x: np.moveaxis(x, axis, 0).reshape(len(target), -1)
            free = np.minimum(free * np.expand_dims(_factors(rows(free), rows(most), wanted), rest), most * 1e6)
            table = np.minimum(free, most)
        if worst < tolerance:
            break
    return table


def largest_share(tokens: np.ndarray, targets: list[np.ndarray], least: float) -> float:
    """About the largest share of all tokens that meets the targets, or ``least``."""
    marginals = lambda x: [x.sum(tuple(a for a in range(x.ndim) if a != axis)) for axis in range(x.ndim)]
    have = marginals(tokens / max(tokens.sum(), 1e-300))
    kept = min([1.0, *(float(h / t) for now, target in zip(have, targets) for h, t in zip(now, target) if h > 0 and t > 0)])
    while kept > least:
        found = marginals(rake(tokens, targets, 200, 1e-6, kept))
        if max(float(np.abs(f - t).max()) for f, t in zip(found, targets)) < 1e-3:
            return kept
        kept *= 0.95
    return least


def token_count(text: Column) -> Column:
    """Words of a text, and one more for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint") + 1


def mix(docs: DataFrame, targets: Targets, id_col: str = "doc_id", tokens_col: str = "n_tokens", seed: int = 0, least_kept: float = LEAST_KEPT) -> DataFrame:
    """All rows with ``weight``, ``probability`` and ``sampled`` added.

    ``targets`` maps a column to the wanted shares of its values, of which
    there are as many as the caller lists. Null and unlisted values together
    keep the share of tokens that they have, and the shares of listed values that
    occur are scaled to the rest. At least the share ``least_kept`` of all tokens is
    sampled, if need be at the cost of the targets of scarce values. The draw is a hash of the id and ``seed``: a repeated row is
    drawn like the first, and a rerun gives the same sample. ``tokens_col`` must
    not be negative; columns named like the new ones are replaced.
    """
    columns = list(targets)
    place = {c: F.coalesce(F.get(F.array(*map(F.lit, range(len(targets[c])))), F.array_position(F.array(*map(F.lit, targets[c])), F.col(c).cast("string")).cast("int") - 1), F.lit(len(targets[c]))) for c in columns}
    cell = F.lit(0)
    shape = [len(targets[c]) + 1 for c in columns]
    for c, size in zip(columns, shape):
        cell = cell * size + place[c]
    sums = docs.groupBy(cell.alias("cell")).agg(F.sum(F.col(tokens_col).cast("double")).alias("tokens")).collect()  # as many rows as listed combinations at most
    tokens = np.zeros(int(np.prod(shape)))
    for row in sums:
        tokens[row.cell] = row.tokens or 0
    tokens = tokens.reshape(shape)
    wanted = []
    for axis, c in enumerate(columns):
        now = tokens.sum(tuple(a for a in range(len(shape)) if a != axis)) / max(tokens.sum(), 1e-300)
        listed = np.where(now[:-1] > 0, list(targets[c].values()), 0.0)
        wanted.append(np.append(listed / max(listed.sum(), 1e-300) * (1 - now[-1]), now[-1]))
    kept = largest_share(tokens, wanted, least_kept)
    share = tokens / max(tokens.sum(), 1e-300)
    weight = np.divide(rake(tokens, wanted, kept=kept), share, out=np.zeros_like(share), where=tokens > 0).ravel()
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) / float(1 << 52)
    out = docs.withColumn("weight", F.get(F.array(*map(F.lit, weight.tolist())), cell))
    out = out.withColumn("probability", F.least(F.col("weight") * kept, F.lit(1.0)))
    return out.withColumn("sampled", draw < F.col("probability"))
