"""One general left lookup join, with policies for clashing names, misses and chains.

A :class:`Lookup` names a table, its key and the column it matches: a fact
column, or a column of an earlier lookup (``("cards", "user_id")`` for the
card's holder). :func:`enrich` attaches any number of lookups to a fact table
under one of three column policies:

* ``suffix``: lookup keys are dropped and a name already taken gets ``_right``
  appended until it is free;
* ``qualify``: every lookup column is kept and a taken name becomes
  ``<lookup>_<name>``;
* ``overlay``: on a match every lookup column (except ``id`` when protected)
  replaces the same-named value, even with NULL; on a miss shared columns keep
  their value and new ones are NULL.

Plan shape. A lookup that hangs off another lookup (the holder off the card)
is joined to that lookup's table first, so the fact is shuffled once per
fact-side key instead of once per hop, and the second hop never meets the
fact's NULL-key rows. The lookup key is converted to the type of the column it
matches, never the other way round, so the fact keeps its partitioning. Join
strategies are left to Catalyst and adaptive execution: a lookup is broadcast
only when its estimated or measured size is under the broadcast threshold,
and a sort-merge join with skew splitting is used beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse.operators.keys import key_align

POLICIES = ("suffix", "qualify", "overlay")


@dataclass(frozen=True)
class Lookup:
    """A lookup table joined left on ``on = right_key``.

    ``on`` is a fact column name, or ``(lookup_name, column)`` for a column of
    an earlier lookup. Lookups on a column that the fact lacks are skipped,
    adding no columns; ``optional`` ones also when their table is empty or
    lacks ``right_key``.
    """

    name: str
    table: DataFrame
    right_key: str
    on: str | tuple[str, str]
    optional: bool = False
    protect: Sequence[str] = field(default_factory=tuple)
    nonempty: bool | None = None


def _lower(names) -> set[str]:
    return {n.lower() for n in names}


def _suffix_name(name: str, taken: set[str]) -> str:
    while name.lower() in taken:
        name = f"{name}_right"
    return name


def _qualify_name(prefix: str, name: str, taken: set[str]) -> str:
    while name.lower() in taken:
        name = f"{prefix}_{name}"
    return name


def freeze(lookups: Sequence[Lookup], folder: str) -> list[Lookup]:
    """Write each lookup table once under ``folder`` and use the written copy.

    For jobs that join the same lookups many times (every micro-batch of a
    stream, every batch of an upsert): the label-file parse and the
    latest-version aggregations then run once, and later joins scan Parquet.
    ``folder`` should be below the cluster's shared checkpoint folder.
    """
    frozen = []
    for i, x in enumerate(lookups):
        path = f"{folder.rstrip('/')}/{i:02d}_{x.name}"
        x.table.write.mode("overwrite").parquet(path)
        table = x.table.sparkSession.read.schema(x.table.schema).parquet(path)
        frozen.append(Lookup(x.name, table, x.right_key, x.on, x.optional, x.protect, x.nonempty))
    return frozen


def nonempty(tables: Sequence[DataFrame]) -> list[bool]:
    """Whether each table has a row, answered by one job of ``LIMIT 1`` scans."""
    if not tables:
        return []
    probes = [t.select(F.lit(i).alias("__probe")).limit(1) for i, t in enumerate(tables)]
    union = probes[0]
    for p in probes[1:]:
        union = union.unionByName(p)
    found = {r[0] for r in union.collect()}
    return [i in found for i in range(len(tables))]


def active_lookups(lookups: Sequence[Lookup], fact_columns: Sequence[str], skip_empty: bool = True) -> list[Lookup]:
    """The lookups that take part: those the fact has no key for, and optional ones with no rows or no key, are left out.

    A lookup hanging off a skipped lookup is skipped too. The emptiness of
    all optional lookups is tested together in one small job on the lookup
    sides only; a lookup whose ``nonempty`` is already known is not probed.
    """
    lookups = [lk for lk in lookups if isinstance(lk.on, tuple) or lk.on in fact_columns]
    probe = [lk for lk in lookups if lk.optional and skip_empty and lk.nonempty is None
             and lk.right_key in lk.table.columns]
    has_rows = dict(zip((id(lk) for lk in probe), nonempty([lk.table for lk in probe])))
    kept: list[Lookup] = []
    names: set[str] = set()
    for lk in lookups:
        if isinstance(lk.on, tuple) and lk.on[0] not in names:
            continue
        if lk.optional:
            if lk.right_key not in lk.table.columns:
                continue
            if skip_empty and not (lk.nonempty if lk.nonempty is not None else has_rows[id(lk)]):
                continue
        kept.append(lk)
        names.add(lk.name)
    return kept


def output_columns(fact_columns: Sequence[str], lookups: Sequence[Lookup], policy: str) -> list[tuple[str, str, str]]:
    """Output columns as ``(name, source, source_column)`` in order, for ``suffix`` or ``qualify``."""
    out = [(c, "fact", c) for c in fact_columns]
    taken = _lower(fact_columns)
    for lk in lookups:
        for c in lk.table.columns:
            if policy == "suffix":
                if c == lk.right_key:
                    continue
                name = _suffix_name(c, taken)
            elif policy == "qualify":
                name = _qualify_name(lk.name, c, taken)
            else:
                raise ValueError(f"no fixed column list for policy {policy}")
            taken.add(name.lower())
            out.append((name, lk.name, c))
    return out


def private_column(i: int, c: str) -> str:
    return f"__l{i}_{c}"


def marker_column(i: int) -> str:
    return f"__l{i}__matched"


def attach(fact: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """The fact with every lookup attached under private column names and a match marker each."""
    index = {lk.name: i for i, lk in enumerate(lookups)}
    fact_types = {f.name: f.dataType for f in fact.schema.fields}
    prepared: dict[int, DataFrame] = {}
    for i, lk in enumerate(lookups):
        if isinstance(lk.on, tuple):
            parent = lookups[index[lk.on[0]]]
            target_type = parent.table.schema[lk.on[1]].dataType
        else:
            target_type = fact_types[lk.on]
        dim = lk.table
        if dim.schema[lk.right_key].dataType != target_type:
            dim = key_align(dim, lk.right_key, target_type)
        dim = dim.where(F.col(lk.right_key).isNotNull())
        dim = dim.select(*[F.col(f"`{c}`").alias(private_column(i, c)) for c in dim.columns],
                         F.lit(True).alias(marker_column(i)))
        prepared[i] = dim

    # Fold each chained lookup into its parent's table, deepest first.
    children: dict[int, list[int]] = {i: [] for i in range(len(lookups))}
    roots: list[int] = []
    for i, lk in enumerate(lookups):
        if isinstance(lk.on, tuple):
            children[index[lk.on[0]]].append(i)
        else:
            roots.append(i)

    def branch(i: int) -> DataFrame:
        df = prepared[i]
        for j in children[i]:
            child = branch(j)
            parent_col = private_column(i, lookups[j].on[1])
            df = df.join(child, df[parent_col] == child[private_column(j, lookups[j].right_key)], "left")
        return df

    out = fact
    for i in roots:
        b = branch(i)
        out = out.join(b, out[lookups[i].on] == b[private_column(i, lookups[i].right_key)], "left")
    return out


def enrich(fact: DataFrame, lookups: Sequence[Lookup], policy: str = "suffix",
           skip_empty: bool = True) -> DataFrame:
    """Left-join ``lookups`` onto ``fact`` in order under the given column policy.

    Every matching lookup row gives one output row (deduplicate a lookup
    first, e.g. with :func:`cardfuse.operators.keys.latest_per_key`, to keep
    one row per fact row). NULL keys never match.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy}")
    active = active_lookups(lookups, fact.columns, skip_empty)
    joined = attach(fact, active)
    index = {lk.name: i for i, lk in enumerate(active)}
    if policy in ("suffix", "qualify"):
        cols = []
        for name, source, c in output_columns(fact.columns, active, policy):
            ref = F.col(f"`{c}`") if source == "fact" else F.col(private_column(index[source], c))
            cols.append(ref.alias(name))
        return joined.select(*cols)
    return joined.select(*overlay_columns(fact.columns, active))


def overlay_columns(fact_columns: Sequence[str], lookups: Sequence[Lookup]) -> list[Column]:
    """Overlay projection over :func:`attach` output, in first-appearance order."""
    current: dict[str, Column] = {c: F.col(f"`{c}`") for c in fact_columns}
    order = list(fact_columns)
    for i, lk in enumerate(lookups):
        matched = F.col(marker_column(i)).isNotNull()
        for c in lk.table.columns:
            if c in lk.protect:
                continue
            value = F.col(private_column(i, c))
            if c in current:
                current[c] = F.when(matched, value).otherwise(current[c])
            else:
                current[c] = value
                order.append(c)
    return [current[c].alias(c) for c in order]
