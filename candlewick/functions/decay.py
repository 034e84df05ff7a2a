"""Exponentially decayed running sums as native window expressions.

Recursive averages such as an EMA have no built-in window function.  They can
all be written as a decayed sum

    S_t = sum_{i <= t} exp(m * (C_i - C_t)) * u_i

where ``C`` is a non-decreasing accumulated log-decay and ``u`` the term added
at each row.  Computed naively, ``exp(C)`` overflows on long series, so the
series is cut into blocks on which ``C`` grows by a bounded amount:

* within a block, ``L_t = exp(-p_t) * running_sum(exp(p_i) * u_i)`` with
  ``p = m * (C - C_first_in_block)``, which stays finite;
* across blocks, ``S_t = L_t + exp(m * (C' - C_t)) * L'`` where ``(L', C')`` is
  the last row of the previous non-empty block.  Blocks before that weigh less
  than ``exp(-40)`` relative to the current row and are left out.

Both window specs sort on ``(key, block, order)`` so they share one sort, and
they are partitioned on the key only through clustering, so no extra exchange
is added after the key's own one.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ids = itertools.count()


@dataclass(frozen=True)
class DecayTerm:
    """One decayed sum: ``sum exp(mult * (C_i - C_t)) * u_i``."""

    c_col: str
    u: Column
    mult: float = 1.0


def decayed_sums(
    df: DataFrame,
    partition: list[str],
    order: list[str],
    c_ref: Column,
    terms: dict[str, DecayTerm],
    width: float = 500.0,
) -> DataFrame:
    """Add one column per term holding its decayed running sum.

    ``c_ref`` must grow at least as fast as ``mult * C`` of every term; blocks
    are cut where it crosses a multiple of ``width``.  Growth of the slowest
    term over one block should stay above about 40 so that dropped blocks are
    below double precision.
    """
    tag = f"_cw_ds{next(_ids)}"
    blk = f"{tag}_blk"
    c_cols = sorted({t.c_col for t in terms.values()})
    base = {c: f"{tag}_base_{i}" for i, c in enumerate(c_cols)}
    u_cols = {name: f"{tag}_u_{i}" for i, name in enumerate(terms)}
    l_cols = {name: f"{tag}_l_{i}" for i, name in enumerate(terms)}
    end = f"{tag}_end"
    carry = f"{tag}_carry"

    # Expressions are written as SQL text: one call per expression keeps plan building cheap.
    in_block = f"PARTITION BY {', '.join([*partition, blk])} ORDER BY {', '.join(order)}"
    # Same sort as in_block: blocks are contiguous in the order, so (blk, order) is the order.
    by_key = f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join([blk, *order])}"
    whole = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    running = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

    out = df.withColumn(blk, F.floor(c_ref / F.lit(width)))
    out = out.select(
        "*",
        *[t.u.alias(u_cols[n]) for n, t in terms.items()],
        *[F.expr(f"min({c}) OVER ({in_block} {whole})").alias(base[c]) for c in c_cols],
        F.expr(f"lead(1) OVER ({in_block}) IS NULL").alias(end),
    )

    def p(t: DecayTerm) -> str:
        return f"(({t.c_col} - {base[t.c_col]}) * {float(t.mult)!r}D)"

    out = out.select(
        "*",
        *[F.expr(f"exp(-{p(t)}) * sum(exp({p(t)}) * {u_cols[n]}) OVER ({in_block} {running})").alias(l_cols[n])
          for n, t in terms.items()],
    )
    fields = [f"'l{i}', {l_cols[n]}" for i, n in enumerate(terms)] + [f"'c{j}', {c}" for j, c in enumerate(c_cols)]
    out = out.withColumn(carry, F.expr(
        f"last(CASE WHEN {end} THEN named_struct({', '.join(fields)}) END, true) "
        f"OVER ({by_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ))
    finals = []
    for i, (n, t) in enumerate(terms.items()):
        j = c_cols.index(t.c_col)
        prev = f"{carry}.l{i} * exp(({carry}.c{j} - {t.c_col}) * {float(t.mult)!r}D)"
        finals.append(F.expr(f"coalesce({l_cols[n]} + {prev}, {l_cols[n]})").alias(n))
    drop = [blk, end, carry, *base.values(), *u_cols.values(), *l_cols.values()]
    return out.select("*", *finals).drop(*drop)
