"""Data-quality jobs: the database's declared constraints as violation reports.

Every check returns rows ``(table_name, rule, row_key)``; ``row_key`` is the
row's primary-key values as text joined by ','. Row-local rules (not null,
domains, ranges, stay dates, age, passport length) are evaluated in one pass
per table: each row yields an array of its failed rules, which is exploded.
Key rules use grouped counts and semi/anti joins on the key columns; those of the
large tables are spread over many partitions, so a task holds few keys.
A rule that evaluates to NULL passes, as a CHECK constraint does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayspark.functions import DateLike, date_lit, key_text
from stayspark.schema import (
    ADULT_YEARS,
    BOUNDED_TABLES,
    DOMAINS,
    FOREIGN_KEYS,
    LARGE_TABLES,
    NULLABLE,
    PASSPORT_LENGTH,
    PRIMARY_KEYS,
    RANGES,
    SCHEMAS,
    TABLE_NAMES,
    UNIQUE_KEYS,
)
from stayspark.tables import ROWS_PER_TASK, Tables, spread_by

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")
AS_OF = dt.date(2025, 12, 31)

RuleList = list[tuple[str, Column]]


def not_null_rules(table: str) -> RuleList:
    """(rule, failing predicate) for each required column of ``table``."""
    optional = set(NULLABLE.get(table, ()))
    return [(f"not_null:{f.name}", F.col(f.name).isNull())
            for f in SCHEMAS[table].fields if f.name not in optional]


def domain_rules(table: str) -> RuleList:
    """A non-NULL value outside the column's list, compared exactly."""
    return [(f"domain:{col}", F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            for col, values in DOMAINS.get(table, {}).items()]


def range_rules(table: str) -> RuleList:
    """Numeric bounds (inclusive) and the stay-date order."""
    rules = []
    for tab, col, low, high in RANGES:
        if tab != table:
            continue
        c = F.col(col)
        bad = reduce(lambda a, b: a | b, [p for p in (
            c < F.lit(low) if low is not None else None,
            c > F.lit(high) if high is not None else None) if p is not None])
        rules.append((f"range:{col}", bad))
    if table == "booking":
        rules.append(("dates:datecheckout", F.col("datecheckout") <= F.col("datecheckin")))
    return rules


def adult_rules(table: str, as_of: DateLike = AS_OF) -> RuleList:
    """Guests born later than ``as_of`` minus 18 calendar years (29 February maps to the 28th)."""
    if table != "guest":
        return []
    cutoff = F.add_months(date_lit(as_of), -12 * ADULT_YEARS)
    return [("adult:birthdate", F.col("birthdate") > cutoff)]


def length_rules(table: str) -> RuleList:
    """Passports longer than the fixed nine-character type."""
    if table != "guest":
        return []
    return [("length:passport", F.length("passport") > PASSPORT_LENGTH)]


def row_violations(df: DataFrame, table: str, rules: RuleList) -> DataFrame:
    """One pass over ``df``: explode each row's failed rules into violation rows."""
    if not rules:
        return _empty(df)
    failed = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))
    return (
        df.select(key_text(*PRIMARY_KEYS[table]).alias("row_key"), F.explode(failed).alias("rule"))
        .select(F.lit(table).alias("table_name"), "rule", "row_key")
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _each_table(t: Tables, make_rules, tables: Iterable[str] = TABLE_NAMES) -> DataFrame:
    frames = [row_violations(getattr(t, name), name, make_rules(name)) for name in tables]
    return _union(frames).distinct()


def check_not_null(t: Tables) -> DataFrame:
    """Missing values in required columns of all eleven tables; two NULLs in one row give two rows."""
    return _each_table(t, not_null_rules)


def check_domains(t: Tables) -> DataFrame:
    """Values outside the eight declared enumerations (case and spaces matter; NULL passes)."""
    return _each_table(t, domain_rules, DOMAINS.keys())


def check_ranges(t: Tables) -> DataFrame:
    """Breaches of the numeric ranges and of stay-date order."""
    return _each_table(t, range_rules, ("discount", "hotel", "room", "hotelservice", "booking", "payment"))


def check_adult(t: Tables, as_of: DateLike = AS_OF) -> DataFrame:
    """Guests younger than 18 on ``as_of``; turning 18 that day passes."""
    return row_violations(t.guest, "guest", adult_rules("guest", as_of)).distinct()


def repeated_keys(df: DataFrame, table: str, key: tuple[str, ...], n_rows: int) -> DataFrame:
    """Primary keys of the rows whose (all non-NULL) ``key`` value is held by two or more of the ``n_rows`` rows of ``df``.

    The few repeated values are hashed and the rows stream past them, so a value that many rows hold
    needs no memory.
    """
    pk = PRIMARY_KEYS[table]
    rows = df.select(*dict.fromkeys((*key, *pk))).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    if table in LARGE_TABLES or n_rows > ROWS_PER_TASK:
        rows = spread_by(rows, key, n_rows)
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    if tuple(key) == tuple(pk):
        return repeated
    return rows.join(repeated.hint("shuffle_hash"), list(key), "left_semi").select(*pk)


def orphan_keys(t: Tables, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    """Primary keys of ``child``'s rows whose ``col`` is no ``pcol`` of ``parent``; NULL passes.

    Keys of a large parent are hashed per partition and the child's rows stream past them, so a parent
    with very many children, such as a corporate guest, needs no memory for them. Up to ``ROWS_PER_TASK`` keys
    of another parent, such as the rooms, are broadcast, so its millions of children are neither shuffled nor sorted.
    """
    rows = getattr(t, child).select(*dict.fromkeys((*PRIMARY_KEYS[child], col))).where(F.col(col).isNotNull())
    keys = getattr(t, parent).select(F.col(pcol).alias(col))
    if parent in BOUNDED_TABLES or parent not in LARGE_TABLES and t.rows[parent] <= ROWS_PER_TASK:
        keys = F.broadcast(keys)
    else:
        both = t.rows[child] + t.rows[parent]
        rows, keys = spread_by(rows, [col], both), spread_by(keys, [col], both).hint("shuffle_hash")
    return rows.join(keys, col, "left_anti").select(*PRIMARY_KEYS[child])


def repeat_breaches(t: Tables, table: str) -> list[tuple[str, DataFrame]]:
    """(rule, primary keys of the rows that break it) for each primary and unique key of ``table``."""
    return [("unique:" + "+".join(key), repeated_keys(getattr(t, table), table, key, t.rows.get(table, 0)))
            for key in (PRIMARY_KEYS[table], *UNIQUE_KEYS.get(table, ()))]


def reference_breaches(t: Tables, table: str) -> list[tuple[str, DataFrame]]:
    """(rule, primary keys of the rows that break it) for each foreign key of ``table``."""
    return [(f"foreign_key:{col}", orphan_keys(t, child, col, parent, pcol))
            for child, col, parent, pcol in FOREIGN_KEYS if child == table]


def _violations(t: Tables, breaches: Callable[[Tables, str], list[tuple[str, DataFrame]]]) -> DataFrame:
    return _union(
        keys.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(*PRIMARY_KEYS[table]).alias("row_key"))
        for table in TABLE_NAMES for rule, keys in breaches(t, table))


def _once(t: Tables, violations: DataFrame) -> DataFrame:
    """Each violation once. If a rule fails everywhere, there are as many as rows, so the tables' size sets the number of tasks."""
    return spread_by(violations, VIOLATION_COLUMNS, sum(t.rows.values())).distinct()


def check_unique(t: Tables) -> DataFrame:
    """Rows whose primary or surviving unique key value is held by another row; exact copies give one row."""
    return _once(t, _violations(t, repeat_breaches))


def check_foreign_keys(t: Tables) -> DataFrame:
    """References to parent rows that do not exist, over the twelve foreign keys; NULL passes."""
    return _once(t, _violations(t, reference_breaches))


def row_rules(table: str, as_of: DateLike = AS_OF) -> RuleList:
    """Every row-local rule of ``table``."""
    return (not_null_rules(table) + domain_rules(table) + range_rules(table)
            + adult_rules(table, as_of) + length_rules(table))


def broken_key_rules(t: Tables, table: str) -> DataFrame:
    """The rows of ``table`` that break foreign-key or repeated-key rules: primary key (``_k_`` columns) and ``_joined``, the rules.

    Only key columns are read and shuffled. Rules are collected as a set (partial
    aggregation keeps a hot key to one set per task).
    """
    pk = PRIMARY_KEYS[table]
    broken = _union(keys.select(*[F.col(c).alias(f"_k_{c}") for c in pk], F.lit(rule).alias("_rule"))
                    for rule, keys in reference_breaches(t, table) + repeat_breaches(t, table))
    return broken.groupBy(*[f"_k_{c}" for c in pk]).agg(F.collect_set("_rule").alias("_joined"))


def mark_rows(t: Tables, table: str, as_of: DateLike = AS_OF, by_key: DataFrame | None = None) -> DataFrame:
    """Every row of ``table`` with ``failed_rules``, the sorted rules it breaks (empty if none).

    The rules are those of ``validate_hotel_tables``. Row-local predicates are
    evaluated on the full row. Foreign-key and repeated-key rules come from
    ``by_key`` (by default ``broken_key_rules``), which holds only the breaking
    keys and is joined back once on the primary key (NULL-safe), so full rows are
    shuffled at most once and not at all when it is small enough to broadcast.
    Rows sharing a primary-key value also share these rules, as they share a row
    key in the violation report; such rows break ``unique`` on that key anyway.
    """
    base = getattr(t, table)
    pk = PRIMARY_KEYS[table]
    by_key = broken_key_rules(t, table) if by_key is None else by_key
    local = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in row_rules(table, as_of)]))
    on = [base[c].eqNullSafe(by_key[f"_k_{c}"]) for c in pk]
    failed = F.sort_array(F.array_distinct(F.concat(local, F.coalesce("_joined", F.array().cast("array<string>")))))
    return base.join(by_key, on, "left").select(*[base[c] for c in SCHEMAS[table].fieldNames()],
                                                 failed.alias("failed_rules"))


def validate_hotel_tables(t: Tables, as_of: DateLike = AS_OF) -> DataFrame:
    """Every breach of the declared constraints across the eleven tables, as distinct rows.

    Row-local rules are one pass per table over the full rows, with no shuffle.
    Foreign keys and key rules join only the key columns (a pruned scan), so
    no full row is shuffled; the distinct at the end collapses the rows of
    exact copies.
    """
    local = [row_violations(getattr(t, name), name, row_rules(name, as_of)) for name in TABLE_NAMES]
    return _once(t, _union([*local, _violations(t, reference_breaches), _violations(t, repeat_breaches)]))


_NN = {
    table: [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, ())]
    for table in TABLE_NAMES
}


def _pk_sql(table: str) -> str:
    return " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in PRIMARY_KEYS[table])


CHECK_NOT_NULL_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, 'not_null:{col}' AS rule, {_pk_sql(table)} AS row_key "
    f"FROM {table} WHERE {col} IS NULL"
    for table in TABLE_NAMES for col in _NN[table]
)

CHECK_DOMAINS_SQL = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, 'domain:{col}' AS rule, {_pk_sql(table)} AS row_key FROM {table} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(v) for v in values)})"
    for table, cols in DOMAINS.items() for col, values in cols.items()
)

CHECK_RANGES_SQL = """
SELECT 'discount' AS table_name, 'range:dscpercent' AS rule, CAST(discountid AS VARCHAR) AS row_key
  FROM discount WHERE dscpercent < 0 OR dscpercent > 100
UNION SELECT 'discount', 'range:amount', CAST(discountid AS VARCHAR) FROM discount WHERE amount < 0
UNION SELECT 'hotel', 'range:numberofstars', CAST(hotelid AS VARCHAR) FROM hotel
  WHERE numberofstars < 1 OR numberofstars > 5
UNION SELECT 'room', 'range:bedspace', CAST(roomid AS VARCHAR) FROM room WHERE bedspace <= 0
UNION SELECT 'room', 'range:pricepernight', CAST(roomid AS VARCHAR) FROM room WHERE pricepernight < 0
UNION SELECT 'hotelservice', 'range:price', CAST(hotelserviceid AS VARCHAR) FROM hotelservice WHERE price < 0
UNION SELECT 'booking', 'range:amount', CAST(bookingid AS VARCHAR) FROM booking WHERE amount < 0
UNION SELECT 'booking', 'dates:datecheckout', CAST(bookingid AS VARCHAR) FROM booking
  WHERE datecheckout <= datecheckin
UNION SELECT 'payment', 'range:amount', CAST(paymentid AS VARCHAR) FROM payment WHERE amount < 0
"""

CHECK_ADULT_SQL = """
SELECT DISTINCT 'guest' AS table_name, 'adult:birthdate' AS rule, CAST(guestid AS VARCHAR) AS row_key
FROM guest WHERE birthdate > DATE '2025-12-31' - INTERVAL 18 YEAR
"""


def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    cols = ", ".join(key)
    present = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (
        f"SELECT '{table}' AS table_name, 'unique:{'+'.join(key)}' AS rule, {_pk_sql(table)} AS row_key "
        f"FROM {table} WHERE {present} AND ({cols}) IN "
        f"(SELECT ({cols}) FROM {table} WHERE {present} GROUP BY {cols} HAVING count(*) > 1)"
    )


CHECK_UNIQUE_SQL = "\nUNION\n".join(
    _unique_sql(table, key)
    for table in TABLE_NAMES for key in (PRIMARY_KEYS[table], *UNIQUE_KEYS.get(table, ()))
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{child}' AS table_name, 'foreign_key:{col}' AS rule, {_pk_sql(child)} AS row_key "
    f"FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS
)

VALIDATE_HOTEL_TABLES_SQL = "\nUNION\n".join([
    CHECK_NOT_NULL_SQL, CHECK_DOMAINS_SQL, CHECK_RANGES_SQL, CHECK_ADULT_SQL,
    "SELECT 'guest' AS table_name, 'length:passport' AS rule, CAST(guestid AS VARCHAR) AS row_key "
    "FROM guest WHERE length(passport) > 9",
    CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL,
])
