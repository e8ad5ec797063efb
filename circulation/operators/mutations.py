"""Set-based inserts, updates and deletes with the schema's rules.

Parquet tables enforce nothing, so every mutation validates its rows against
the table spec and returns a new table rather than changing one in place:
rows that break a rule are set aside with their reasons instead of failing
the whole batch. All work is joins and aggregates; no row passes through the
driver except single scalars (the largest existing key).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulation.functions.clock import as_timestamp, day_of
from circulation.functions.ranking import with_positions
from circulation.functions.text import declared_spelling, folded
from circulation.operators.integrity import ROW_LOCAL
from circulation.runtime import shared_dir
from circulation.schema import NOW, TODAY, SCHEMA_TABLES, TableSpec, spec


def _ts(now) -> Column:
    return as_timestamp(now)


# Defaults ----------------------------------------------------------------


def apply_defaults(rows: DataFrame, table: str, now) -> DataFrame:
    """Complete rows that omit columns: an omitted column takes its declared
    default (a constant, the date of `now`, or `now`), or null. A supplied
    column is kept as given, explicit nulls included; text that is no value of
    the column's type becomes null. The generated key is
    left null when omitted; `assign_ids` fills it."""
    s = spec(table)
    ts = _ts(now)
    present = set(rows.columns)
    out = []
    for c in s.columns:
        if c.name in present:
            out.append(F.col(c.name).try_cast(c.dtype).alias(c.name))
        elif c.default == NOW:
            out.append(ts.alias(c.name))
        elif c.default == TODAY:
            out.append(day_of(now).alias(c.name))
        else:
            out.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    extra = [F.col(x) for x in rows.columns if x not in {c.name for c in s.columns}]
    return rows.select(*out, *extra)


# Keys --------------------------------------------------------------------


def max_key(existing: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one scalar to the driver)."""
    m = existing.agg(F.max(key)).first()[0]
    return int(m or 0)


def assign_ids(existing: DataFrame, rows: DataFrame, key: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Give `rows` dense increasing keys above the largest existing key: the
    row that is r-th in `order_by` (which must be a total order) gets
    `max + r`. Positions come from `with_positions`, so keys are repeatable
    and no single task numbers every row."""
    m = max_key(existing, key)
    ranked = with_positions(rows.drop(key) if key in rows.columns else rows, list(order_by), (), "_pos")
    return ranked.withColumn(key, (F.lit(m) + F.col("_pos")).cast("long")).drop("_pos")


# Validation --------------------------------------------------------------


def _key_expr(s: TableSpec, c: str) -> Column:
    return folded(c) if s.column(c).dtype.simpleString() == "string" else F.col(c)


def validate(db, table: str, rows: DataFrame, existing: DataFrame | None = None, key_sets=None) -> DataFrame:
    """`rows` plus `reasons`, an array naming every rule a row breaks (empty
    when the row is valid).

    Checked: required columns, row rules, enumerations and size bounds;
    primary and unique keys, both within the batch (every row of a colliding
    group is rejected; nulls never collide; text compares ignoring case and
    accents) and against `existing`; and every non-null reference, which must
    name a parent row in `db`.
    """
    s = spec(table)
    local = [r for k in ROW_LOCAL for r in ROW_LOCAL[k](s)]
    df = rows.withColumn("_local", F.array_compact(F.array(*local)) if local else F.array().cast("array<string>"))
    flags = []
    keys = key_sets if key_sets is not None else [list(s.key)] + [[u] for u in s.unique]
    for i, ks in enumerate(keys):
        exprs = [_key_expr(s, k) for k in ks]
        names = [f"_k{i}_{j}" for j in range(len(ks))]
        df = df.select("*", *[e.alias(n) for e, n in zip(exprs, names)])
        nonnull = None
        for n in names:
            nonnull = F.col(n).isNotNull() if nonnull is None else (nonnull & F.col(n).isNotNull())
        dup = df.where(nonnull).groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
            *names, F.lit(True).alias(f"_dup{i}")
        )
        df = df.join(dup, names, "left")
        flags.append(F.when(F.col(f"_dup{i}"), F.lit(f"duplicate:{','.join(ks)}")))
        if existing is not None:
            ex = existing.select(*[_key_expr(s, k).alias(n) for k, n in zip(ks, names)]).where(
                F.col(names[0]).isNotNull()
            ).distinct().withColumn(f"_ex{i}", F.lit(True))
            df = df.join(ex, names, "left")
            flags.append(F.when(F.col(f"_ex{i}"), F.lit(f"exists:{','.join(ks)}")))
        df = df.drop(*names)
    for fk in s.foreign_keys:
        parent = db[fk.parent].select(F.col(fk.parent_column).alias(f"_p_{fk.column}")).distinct()
        parent = parent.withColumn(f"_has_{fk.column}", F.lit(True))
        df = df.join(parent, F.col(fk.column) == F.col(f"_p_{fk.column}"), "left").drop(f"_p_{fk.column}")
        flags.append(
            F.when(F.col(fk.column).isNotNull() & F.col(f"_has_{fk.column}").isNull(), F.lit(f"foreign_key:{fk.column}"))
        )
    reasons = F.concat(F.col("_local"), F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>"))
    helper = [c for c in df.columns if c.startswith("_dup") or c.startswith("_ex") or c.startswith("_has_")]
    return df.withColumn("reasons", reasons).drop("_local", *helper)


def in_declared_spelling(df: DataFrame, table: str) -> DataFrame:
    """Enumerated values stored in their declared spelling (valid rows only)."""
    s = spec(table)
    for c in s.columns:
        if c.enum and c.name in df.columns:
            df = df.withColumn(c.name, F.coalesce(declared_spelling(c.name, c.enum), F.col(c.name)))
    return df


@dataclass
class InsertResult:
    """The table after the insert, the accepted rows as stored, and the
    rejected rows with their `reasons`."""

    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def insert_rows(db, table: str, rows: DataFrame, now, order_by: Sequence[str] | None = None) -> InsertResult:
    """Append rows that may omit columns: defaults, then keys for rows without
    one (ordered by `order_by`, then the other supplied columns), then
    validation against the current table.
    The batch is expected to be free of exact repeats."""
    s = spec(table)
    current = db[table]
    unread = [
        F.when(F.col(c).isNotNull() & F.col(c).try_cast(s.column(c).dtype).isNull(), F.lit(f"malformed:{c}"))
        for c in rows.columns
        if c in s.names
    ]
    full = apply_defaults(rows.withColumn("_unread", F.array_compact(F.array(*unread))), table, now)
    if s.generated_key and len(s.key) == 1 and s.key[0] not in rows.columns:
        # Every supplied column breaks ties, so the order is total for a batch
        # without exact repeats and keys are the same on every run.
        order = list(order_by or []) + [c for c in rows.columns if c not in (order_by or [])]
        full = assign_ids(current, full, s.key[0], order)
    checked = validate(db, table, full, existing=current).withColumn("reasons", F.concat("_unread", "reasons")).drop("_unread")
    ok = F.size("reasons") == 0
    accepted = in_declared_spelling(checked.where(ok), table).select(*s.names)
    rejected = checked.where(~ok)
    return InsertResult(table=current.unionByName(accepted), accepted=accepted, rejected=rejected)


def insert_ignore(rows: DataFrame, table: str, order_by: str, existing: DataFrame | None = None) -> DataFrame:
    """Rows kept by an insert that skips collisions: taken in `order_by`
    order, a row is kept when no earlier kept row (and no existing row)
    shares its primary key or any unique value; a skipped row blocks nothing.

    Exact, in rounds: a row that comes first on every key among the rows
    still undecided is kept for certain; rows colliding with newly kept rows
    are dropped; the rest go to the next round. Each round is a few
    aggregates and joins and the lineage is checkpointed between rounds.
    """
    s = spec(table)
    keys = [list(s.key)] + [[u] for u in s.unique]
    names = [f"_k_{'_'.join(k)}" for k in keys]

    def value(columns: list[str]) -> Column:
        """A key as one value, null if any of its columns is."""
        parts = [_key_expr(s, c) for c in columns]
        return parts[0] if len(parts) == 1 else F.when(reduce(and_, [p.isNotNull() for p in parts]), F.struct(*parts))

    pending = rows.select("*", *[value(k).alias(n) for k, n in zip(keys, names)])
    if existing is not None:
        for k, n in zip(keys, names):
            ex = existing.select(value(k).alias(n)).where(F.col(n).isNotNull()).distinct()
            pending = pending.join(ex, n, "left_anti")
    shared_dir(rows.sparkSession)
    kept_parts = []
    while True:
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
        first = None
        for n in names:
            m = pending.where(F.col(n).isNotNull()).groupBy(n).agg(F.min(order_by).alias(f"_min_{n}"))
            t = pending.join(m, n, "left").select(order_by, f"_min_{n}")
            first = t if first is None else first.join(t, order_by)
        cond = None
        for n in names:
            c = F.col(f"_min_{n}").isNull() | (F.col(f"_min_{n}") == F.col(order_by))
            cond = c if cond is None else (cond & c)
        winners = first.where(cond).select(order_by)
        kept = pending.join(winners, order_by, "left_semi").checkpoint(eager=True)
        kept_parts.append(kept)
        rest = pending.join(winners, order_by, "left_anti")
        for n in names:
            rest = rest.join(kept.select(n).where(F.col(n).isNotNull()).distinct(), n, "left_anti")
        pending = rest
    if not kept_parts:
        return rows.limit(0)
    out = kept_parts[0]
    for p in kept_parts[1:]:
        out = out.unionByName(p)
    return out.drop(*names)


# Updates -----------------------------------------------------------------


@dataclass
class UpdateResult:
    table: DataFrame
    rejected: DataFrame


def update_rows(db, table: str, changes: DataFrame, now) -> UpdateResult:
    """Keyed update: `changes` holds the key (unique per change) and the
    columns to set. A change is refused and reported if a value is none of its
    column's type, or if it would introduce a row-local violation, name a parent that does not exist, or take a unique
    text value that another row has before or after the batch; `updated_at` moves to `now` only on rows where a
    value actually changed."""
    s = spec(table)
    key = list(s.key)
    cols = [c for c in changes.columns if c not in key]
    current = db[table]
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = current.join(ch, key, "left")
    local = [r for k in ROW_LOCAL for r in ROW_LOCAL[k](s)]
    candidate = joined.withColumn("_before", F.array_compact(F.array(*local)))
    for c in cols:
        candidate = candidate.withColumn(f"_old_{c}", F.col(c)).withColumn(
            c, F.when(F.col("_hit"), F.col(f"_new_{c}").try_cast(s.column(c).dtype)).otherwise(F.col(c))
        )
    candidate = candidate.withColumn("_after", F.array_compact(F.array(*local)))
    # A change is refused only for violations it introduces; a rule the
    # stored row already broke does not block changing another column.
    candidate = candidate.withColumn("reasons", F.array_except("_after", "_before"))
    flags = [F.when(F.col(f"_new_{c}").isNotNull() & F.col(f"_new_{c}").try_cast(s.column(c).dtype).isNull(), F.lit(f"malformed:{c}")) for c in cols]
    for fk in [f for f in s.foreign_keys if f.column in cols]:
        parents = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn(f"_has_{fk.column}", F.lit(True))
        candidate = candidate.join(parents, fk.column, "left")
        moved = F.col(fk.column).isNotNull() & ~F.col(fk.column).eqNullSafe(F.col(f"_old_{fk.column}"))
        flags.append(F.when(moved & F.col(f"_has_{fk.column}").isNull(), F.lit(f"foreign_key:{fk.column}")))
    for u in [u for u in s.unique if u in cols]:
        # A value is taken if a row of another key has it before or after the batch.
        now_and_then = F.explode(F.array(_key_expr(s, u), folded(f"_old_{u}")))
        holders = candidate.select(now_and_then.alias("_value"), F.struct(*key).alias("_holder")).where("_value is not null")
        holders = holders.groupBy("_value").agg((F.min("_holder") != F.max("_holder")).alias(f"_taken_{u}"))
        candidate = candidate.withColumn("_value", _key_expr(s, u)).join(holders, "_value", "left").drop("_value")
        moved = ~_key_expr(s, u).eqNullSafe(folded(f"_old_{u}"))
        flags.append(F.when(moved & F.col(f"_taken_{u}"), F.lit(f"exists:{u}")))
    if flags:
        candidate = candidate.withColumn("reasons", F.concat("reasons", F.array_compact(F.array(*flags))))
    bad = F.col("_hit") & (F.size("reasons") > 0)
    changed = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        changed = d if changed is None else (changed | d)
    restored = candidate
    for c in cols:
        restored = restored.withColumn(c, F.when(bad, F.col(f"_old_{c}")).otherwise(F.col(c)))
    if "updated_at" in s.names:
        restored = restored.withColumn(
            "updated_at", F.when(F.col("_hit") & ~bad & changed, _ts(now)).otherwise(F.col("updated_at"))
        )
    rejected = candidate.where(bad).select(*key, "reasons")
    return UpdateResult(table=restored.select(*s.names), rejected=rejected)


# Deletes -----------------------------------------------------------------


def _children(table: str, rule: str):
    return [(t, fk) for t in SCHEMA_TABLES for fk in t.foreign_keys if fk.parent == table and fk.on_delete == rule]


@dataclass
class DeleteResult:
    """Outcome per targeted key (`deleted` true or false), and the tables
    changed by the delete and its cascades and set-null actions."""

    outcome: DataFrame
    tables: dict


def delete_rows(db, table: str, keys: DataFrame) -> DeleteResult:
    """Delete rows by key, in the order the schema prescribes: keys still
    referenced by a RESTRICT relationship are refused; for the rest, child
    rows of CASCADE relationships are removed (one level deep, repeated rows
    each) and SET NULL references are nulled."""
    s = spec(table)
    if len(s.key) > 1:  # no table refers to a composite key
        gone = keys.select(*s.key).distinct()
        return DeleteResult(gone.withColumn("deleted", F.lit(True)), {table: db[table].join(gone, list(s.key), "left_anti")})
    pk = s.key[0]
    targets = keys.select(pk).distinct()
    blocked = None
    for child, fk in _children(table, "RESTRICT"):
        refs = db[child.name].select(F.col(fk.column).alias(pk)).where(F.col(pk).isNotNull()).distinct()
        hit = targets.join(refs, pk, "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    if blocked is not None:
        blocked = blocked.distinct().withColumn("_blocked", F.lit(True))
        outcome = targets.join(blocked, pk, "left").select(pk, F.col("_blocked").isNull().alias("deleted"))
    else:
        outcome = targets.select(pk, F.lit(True).alias("deleted"))
    gone = outcome.where("deleted").select(pk)
    tables = {table: db[table].join(gone, pk, "left_anti")}
    for child, fk in _children(table, "CASCADE"):
        c = tables.get(child.name, db[child.name])
        tables[child.name] = c.join(gone.select(F.col(pk).alias(fk.column)), fk.column, "left_anti")
        tables[f"{child.name}:removed"] = c.join(gone.select(F.col(pk).alias(fk.column)), fk.column, "left_semi")
    for child, fk in _children(table, "SET NULL"):
        c = tables.get(child.name, db[child.name])
        hit = gone.select(F.col(pk).alias(fk.column), F.lit(True).alias("_gone"))
        tables[child.name] = (
            c.join(hit, fk.column, "left")
            .withColumn(fk.column, F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col(fk.column)))
            .select(*c.columns)
        )
    return DeleteResult(outcome=outcome, tables=tables)


def delete_restrict(db, table: str, keys: DataFrame) -> DeleteResult:
    """Delete rows, refusing keys that a RESTRICT relationship still uses."""
    return delete_rows(db, table, keys)


def delete_cascade(db, table: str, keys: DataFrame) -> DeleteResult:
    """Delete rows and the child rows of their CASCADE relationships."""
    return delete_rows(db, table, keys)


def delete_set_null(db, table: str, keys: DataFrame) -> DeleteResult:
    """Delete rows and null the SET NULL references to them."""
    return delete_rows(db, table, keys)


# Bulk intake -------------------------------------------------------------


def add_books(db, rows: DataFrame, now) -> InsertResult:
    """Bulk catalog intake. Omitted copy counts take the declared default of
    one copy each (not the total)."""
    return insert_rows(db, "books", rows, now, order_by=["isbn"])


def register_members(db, rows: DataFrame, now) -> InsertResult:
    """Bulk enrolment: omitted status is Active, the start date is the date of
    `now`, fines start at 0.00; rows are then validated."""
    return insert_rows(db, "members", rows, now, order_by=["member_number"])
