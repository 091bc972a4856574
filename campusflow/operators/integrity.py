"""Constraint checks and restricted changes over the school tables.

Parquet enforces neither keys nor NOT NULL, so the declared constraints are
checked by jobs: one scan per table for column rules, an aggregate per key,
and an aggregate-then-anti-join per foreign key.  Deleting or re-keying a
parent row is allowed only when no child row refers to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.sources.schema import (
    FOREIGN_KEYS,
    MAX_LENGTH,
    PRIMARY_KEYS,
    RANGES,
    REQUIRED,
    SCHOOL_TABLES,
    first_column,
)
from campusflow.sources.tables import School
from campusflow.workspace import cut_lineage


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every rule of ``table``."""
    rules: list[tuple[str, str, Column]] = []
    for col in REQUIRED[table]:
        rules.append((col, "not_null", F.col(col).isNull()))
    for col, limit in MAX_LENGTH[table].items():
        rules.append((col, "too_long", F.coalesce(F.char_length(col) > limit, F.lit(False))))
    for col, lo, hi in RANGES[table]:
        bad = F.col(col) < lo
        if hi is not None:
            bad = bad | (F.col(col) > hi)
        rules.append((col, "out_of_range", F.coalesce(bad, F.lit(False))))
    return rules


def failed_rules(table: str) -> Column:
    checks = [
        F.when(bad, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, bad in column_rules(table)
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def row_is_valid(table: str) -> Column:
    return ~reduce(lambda a, b: a | b, [bad for _, _, bad in column_rules(table)])


def _key_2(table: str) -> Column:
    return F.col("stu_id") if table == "exam_score" else F.lit(None).cast("string")


def check_columns(db: School) -> DataFrame:
    """One row per table row, column and broken rule."""
    parts = []
    for table in SCHOOL_TABLES:
        parts.append(
            db.table(table)
            .select(
                F.lit(table).alias("table_name"),
                F.col(first_column(table)).cast("string").alias("key_1"),
                _key_2(table).alias("key_2"),
                F.explode(failed_rules(table)).alias("f"),
            )
            .select("table_name", "key_1", "key_2", "f.column_name", "f.rule")
        )
    return reduce(DataFrame.unionByName, parts)


def _check_columns_sql() -> str:
    parts = []
    for table in SCHOOL_TABLES:
        key2 = "stu_id" if table == "exam_score" else "CAST(NULL AS VARCHAR)"
        conds = [(c, "not_null", f"{c} IS NULL") for c in REQUIRED[table]]
        conds += [(c, "too_long", f"length({c}) > {n}") for c, n in MAX_LENGTH[table].items()]
        for c, lo, hi in RANGES[table]:
            cond = f"{c} < {lo}" + (f" OR {c} > {hi}" if hi is not None else "")
            conds.append((c, "out_of_range", cond))
        for col, rule, cond in conds:
            parts.append(
                f"SELECT '{table}' AS table_name, CAST({first_column(table)} AS VARCHAR) AS key_1, "
                f"{key2} AS key_2, '{col}' AS column_name, '{rule}' AS rule "
                f"FROM {table} WHERE {cond}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()


def check_primary_keys(db: School) -> DataFrame:
    """Key values held by two or more rows, with the number of distinct rows."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = db.table(table)
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        whole = df.filter(present).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = whole.groupBy(*key).agg(
            F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_distinct")
        )
        parts.append(
            per_key.filter(F.col("n") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key[0]).alias("key_1"),
                (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("string")).alias("key_2"),
                "n",
                "n_distinct",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _check_primary_keys_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        key2 = key[1] if len(key) > 1 else "CAST(NULL AS VARCHAR)"
        present = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(
            f"SELECT '{table}' AS table_name, {key[0]} AS key_1, {key2} AS key_2, "
            f"CAST(sum(c) AS BIGINT) AS n, count(*) AS n_distinct FROM "
            f"(SELECT *, count(*) AS c FROM {table} WHERE {present} GROUP BY ALL) w "
            f"GROUP BY {', '.join(key)} HAVING sum(c) > 1"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEYS_SQL = _check_primary_keys_sql()


def parent_keys(db: School, table: str, column: str) -> DataFrame:
    return db.table(table).select(F.col(column).alias("_parent")).filter(
        F.col("_parent").isNotNull()
    ).distinct()


def orphan_values(db: School, constraint: str) -> DataFrame:
    """(missing_key, n) for one foreign key: child values with no parent row."""
    child, ccol, parent, pcol = FOREIGN_KEYS[constraint]
    counts = (
        db.table(child)
        .filter(F.col(ccol).isNotNull())
        .groupBy(F.col(ccol).alias("missing_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent_keys(db, parent, pcol)
    return counts.join(parents, counts["missing_key"] == parents["_parent"], "left_anti")


def check_foreign_keys(db: School) -> DataFrame:
    """One row per constraint and child value that has no parent."""
    return reduce(
        DataFrame.unionByName,
        [
            orphan_values(db, name).select(
                F.lit(name).alias("constraint_name"), "missing_key", "n"
            )
            for name in FOREIGN_KEYS
        ],
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS constraint_name, c.{ccol} AS missing_key, count(*) AS n "
    f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}"
    for name, (child, ccol, parent, pcol) in FOREIGN_KEYS.items()
)


def integrity_summary(db: School) -> DataFrame:
    """Rows failing column rules, sharing a key, or pointing to a missing parent, per table.

    Each table is grouped by its key once, and the groups' counts are summed.
    """
    parts = []
    for table in SCHOOL_TABLES:
        flagged = db.table(table).withColumn("_bad", ~row_is_valid(table))
        flags = []
        for i, name in enumerate(n for n, spec in FOREIGN_KEYS.items() if spec[0] == table):
            col = FOREIGN_KEYS[name][1]
            bad = orphan_values(db, name).select(F.col("missing_key").alias(f"_m{i}"), F.lit(True).alias(f"_o{i}"))
            flagged = flagged.join(bad, flagged[col] == bad[f"_m{i}"], "left")
            flags.append(F.coalesce(F.col(f"_o{i}"), F.lit(False)))
        orphan = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
        key = PRIMARY_KEYS.get(table, ())
        per_key = flagged.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_bad")).alias("_bad"), F.count_if(orphan).alias("_orphans")
        )
        # A NULL in the key repeats nothing, nor does a table without a key.
        repeated = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key], F.lit(bool(key))) & (F.col("_rows") > 1)
        counts = per_key.agg(
            *[
                F.coalesce(F.sum(value), F.lit(0)).alias(name)
                for name, value in (
                    ("total_rows", F.col("_rows")),
                    ("column_rules", F.col("_bad")),
                    ("repeated_keys", F.when(repeated, F.col("_rows")).otherwise(0)),
                    ("orphans", F.col("_orphans")),
                )
            ]
        )
        checks = [
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violating_rows"))
            for c in ("column_rules", "repeated_keys", "orphans")
        ]
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*checks)).alias("c"), "total_rows")
            .select("table_name", "c.check_name", "c.violating_rows", "total_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _integrity_summary_sql() -> str:
    parts = []
    for table in SCHOOL_TABLES:
        conds = [f"{c} IS NULL" for c in REQUIRED[table]]
        conds += [f"coalesce(length({c}) > {n}, false)" for c, n in MAX_LENGTH[table].items()]
        for c, lo, hi in RANGES[table]:
            conds.append(f"coalesce({c} < {lo}" + (f" OR {c} > {hi}" if hi is not None else "") + ", false)")
        parts.append(
            f"SELECT '{table}' AS table_name, 'column_rules' AS check_name, "
            f"count(*) FILTER (WHERE {' OR '.join(conds)}) AS violating_rows, "
            f"count(*) AS total_rows FROM {table}"
        )
        key = PRIMARY_KEYS.get(table)
        if key:
            present = " AND ".join(f"{k} IS NOT NULL" for k in key)
            keys = ", ".join(key)
            rep = (
                f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} "
                f"WHERE {present} GROUP BY {keys}) g WHERE c > 1)"
            )
        else:
            rep = "0"
        parts.append(
            f"SELECT '{table}', 'repeated_keys', CAST({rep} AS BIGINT), (SELECT count(*) FROM {table})"
        )
        fks = [(c, p, pc) for child, c, p, pc in FOREIGN_KEYS.values() if child == table]
        if fks:
            cond = " OR ".join(
                f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = t.{c}))"
                for c, p, pc in fks
            )
            orph = f"(SELECT count(*) FROM {table} t WHERE {cond})"
        else:
            orph = "0"
        parts.append(
            f"SELECT '{table}', 'orphans', CAST({orph} AS BIGINT), (SELECT count(*) FROM {table})"
        )
    return "\nUNION ALL\n".join(parts)


INTEGRITY_SUMMARY_SQL = _integrity_summary_sql()


# Children of each parent table: parent -> [(child table, child column)].
REFERENCES: dict[str, list[tuple[str, str]]] = {}
for _name, (_child, _ccol, _parent, _pcol) in FOREIGN_KEYS.items():
    REFERENCES.setdefault(_parent, []).append((_child, _ccol))


def reference_counts(db: School, table: str) -> DataFrame:
    """(key, n_refs_<child>_<col>...) for every key of ``table`` that a child row names."""
    key = first_column(table)
    refs = [
        db.table(child)
        .filter(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(key))
        .agg(F.count(F.lit(1)).alias(f"n_{child}_{col}"))
        for child, col in REFERENCES.get(table, [])
    ]
    return reduce(lambda a, b: a.join(b, key, "full"), refs) if refs else None


def restrict_delete(db: School, table: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the rows of ``table`` whose key is in ``keys`` (one ``key`` column) unless referenced.

    One outcome per requested key: the key, n_refs (child rows naming it,
    repeats included) and status UNKNOWN_KEY, REFERENCED or DELETED.
    Returns (outcomes, new table).
    """
    key = first_column(table)
    df = db.table(table)
    held = df.select(F.col(key).alias("_held")).filter(F.col("_held").isNotNull()).distinct()
    refs = reference_counts(db, table)
    asked = keys.select(F.col("key").alias(key)).distinct()
    if refs is not None:
        counted = [c for c in refs.columns if c != key]
        total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in counted])
        asked = asked.join(refs.select(key, total.alias("n_refs")), key, "left")
    else:
        asked = asked.withColumn("n_refs", F.lit(0))
    decided = asked.join(held, asked[key] == held["_held"], "left").select(
        F.col(key).alias("key"),
        F.coalesce("n_refs", F.lit(0)).cast("long").alias("n_refs"),
        F.when(F.col("_held").isNull(), F.lit("UNKNOWN_KEY"))
        .when(F.coalesce("n_refs", F.lit(0)) > 0, F.lit("REFERENCED"))
        .otherwise(F.lit("DELETED"))
        .alias("status"),
    )
    gone = decided.filter(F.col("status") == "DELETED").select(F.col("key").alias(key))
    return decided, df.join(gone, key, "left_anti")


def purge_unused_courses(db: School) -> tuple[DataFrame, DataFrame]:
    """Decide, per course row, whether it may be deleted.

    Returns (decisions, kept courses).  A course is DELETED only when no
    section and no score names it; referenced courses are never removed.
    """
    sections = db.class_section.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_sections"))
    scores = db.exam_score.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_scores"))
    decided = (
        db.course.join(sections, "course_id", "left")
        .join(scores, "course_id", "left")
        .select(
            *db.course.columns,
            F.coalesce("n_sections", F.lit(0)).alias("n_sections"),
            F.coalesce("n_scores", F.lit(0)).alias("n_scores"),
        )
        .withColumn(
            "status",
            F.when((F.col("n_sections") == 0) & (F.col("n_scores") == 0), F.lit("DELETED")).otherwise(
                F.lit("REFERENCED")
            ),
        )
    )
    decisions = decided.select("course_id", "n_sections", "n_scores", "status")
    kept = decided.filter(F.col("status") == "REFERENCED").select(*db.course.columns)
    return decisions, kept


PURGE_UNUSED_COURSES_SQL = """
SELECT c.course_id,
       (SELECT count(*) FROM class_section s WHERE s.course_id = c.course_id) AS n_sections,
       (SELECT count(*) FROM exam_score e WHERE e.course_id = c.course_id) AS n_scores,
       CASE WHEN (SELECT count(*) FROM class_section s WHERE s.course_id = c.course_id) = 0
             AND (SELECT count(*) FROM exam_score e WHERE e.course_id = c.course_id) = 0
            THEN 'DELETED' ELSE 'REFERENCED' END AS status
FROM course c
"""


def _first_claims(changes: DataFrame) -> DataFrame:
    """The changes accepted when taken in ``seq`` order, each old and each new key once.

    Each round accepts the changes that are first for both of their keys and drops
    those that compete with them; what is left, few after a round or two, goes on.
    """
    accepted, left = None, cut_lineage(changes)
    while accepted is None or not left.isEmpty():
        first = left
        for key in ("old_key", "new_key"):
            first = first.join(left.groupBy(key).agg(F.min("seq").alias("seq")), [key, "seq"], "left_semi")
        first = cut_lineage(first)
        accepted = first if accepted is None else accepted.unionByName(first)
        left = cut_lineage(left.join(first, "old_key", "left_anti").join(first, "new_key", "left_anti"))
    return accepted


def restrict_key_update(db: School, table: str, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change primary key values of ``table`` where nothing refers to the old key.

    ``changes`` holds (seq, old_key, new_key).  Checks use the tables before
    the batch.  Status, first match wins: UNKNOWN_KEY (no row holds
    old_key), REFERENCED (a child row names old_key), KEY_TAKEN (new_key is
    NULL, held by a row, or claimed by an earlier accepted change),
    DEFERRED (an earlier accepted change has the same old_key), UPDATED.
    Returns (outcomes, new table).
    """
    key = first_column(table)
    df = db.table(table)
    held = df.select(F.col(key).alias("_held")).filter(F.col("_held").isNotNull()).distinct()
    refs = reference_counts(db, table)
    req = changes.join(held, changes["old_key"] == held["_held"], "left").withColumn(
        "_known", F.col("_held").isNotNull()
    ).drop("_held")
    taken = held.withColumnRenamed("_held", "_taken")
    req = req.join(taken, req["new_key"] == taken["_taken"], "left").withColumn(
        "_free", F.col("new_key").isNotNull() & F.col("_taken").isNull()
    ).drop("_taken")
    if refs is not None:
        ref_keys = refs.select(F.col(key).alias("_ref")).distinct()
        req = req.join(ref_keys, req["old_key"] == ref_keys["_ref"], "left").withColumn(
            "_referenced", F.col("_ref").isNotNull()
        ).drop("_ref")
    else:
        req = req.withColumn("_referenced", F.lit(False))
    ok = F.col("_known") & ~F.col("_referenced") & F.col("_free")
    accepted = _first_claims(req.filter(ok).select("seq", "old_key", "new_key"))
    by_old = accepted.select(F.col("old_key").alias("_fo"), F.col("seq").alias("_fo_seq"))
    by_new = accepted.select(F.col("new_key").alias("_fn"), F.col("seq").alias("_fn_seq"))
    req = req.join(by_old, req["old_key"] == by_old["_fo"], "left").join(by_new, req["new_key"] == by_new["_fn"], "left")
    status = (
        F.when(~F.col("_known"), F.lit("UNKNOWN_KEY"))
        .when(F.col("_referenced"), F.lit("REFERENCED"))
        .when(~F.col("_free") | (F.col("_fn_seq") < F.col("seq")), F.lit("KEY_TAKEN"))
        .when(F.col("_fo_seq") < F.col("seq"), F.lit("DEFERRED"))
        .otherwise(F.lit("UPDATED"))
    )
    outcomes = req.select(
        "seq", F.lit(table).alias("table_name"), "old_key", "new_key", status.alias("status")
    )
    moved = outcomes.filter(F.col("status") == "UPDATED").select(
        F.col("old_key").alias("_old"), F.col("new_key").alias("_new")
    )
    new_table = df.join(moved, df[key] == moved["_old"], "left").select(
        *[
            (F.coalesce(F.col("_new"), F.col(key)).alias(key) if c == key else F.col(c))
            for c in df.columns
        ]
    )
    return outcomes, new_table
