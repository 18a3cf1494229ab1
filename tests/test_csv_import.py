"""CSV import: types, nulls and distinct values of each column, and values that survive unchanged."""

from __future__ import annotations

import csv
import math
import os

from tabscore.plans import training
from tabscore.sources import csv_import, tables

#: Made-up fields with odd spacing, quoting and numbers; the type that the column should get; its different values.
COLUMNS = {
    "small": (["1", "-2147483648", "", "+5", "1"], "int", 3),
    "large": (["1", "2147483648", "", "1", "01"], "bigint", 2),
    "huge": (["1", "9223372036854775808", "", "", ""], "double", 2),
    "real": (["0.0", "-0.0", "NaN", "NaN", "1e3"], "double", 3),
    "infinite": (["Infinity", "-Infinity", ".5", "5.", ""], "double", 4),
    "spaced": (["1", " 2", "3", "", ""], "string", 3),
    "broken": (["5\n", "a\r\nb", 'say "x", then\n\n', "  two  ", "\\"], "string", 5),
    "suffix": (["1d", "2", "3", "4", "5"], "string", 5),
    "nothing": (["", "", "", "", ""], "string", 0),
    "dotted.name": (["NULL", "null", "é", "é", "#"], "string", 4),
}


def _write(path, names, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(names)
        writer.writerows(rows)


def test_types_and_values(spark, tmp_path):
    rows = list(zip(*[fields for fields, _, _ in COLUMNS.values()]))
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in" / "a.csv", COLUMNS, rows[:2])
    _write(tmp_path / "in" / "b.csv", COLUMNS, rows[2:])
    got = csv_import.import_csv(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("column_pos").collect()
    want = [(i, name, kind, 5, fields.count(""), distinct)
            for i, (name, (fields, kind, distinct)) in enumerate(COLUMNS.items(), 1)]
    assert [tuple(r) for r in got] == want
    typed = spark.read.parquet(str(tmp_path / "out"))
    assert [t for _, t in typed.dtypes] == [kind for _, kind, _ in COLUMNS.values()]
    texts = {r["broken"] for r in typed.collect()}
    assert texts == set(COLUMNS["broken"][0])
    assert sum(math.isnan(r.real) for r in typed.collect()) == 2


def test_header_alone(spark, tmp_path):
    _write(tmp_path / "empty.csv", ["a", "b"], [])
    got = csv_import.import_csv(spark, str(tmp_path / "empty.csv"), str(tmp_path / "out")).orderBy("column_pos").collect()
    assert [tuple(r) for r in got] == [(1, "a", "string", 0, 0, 0), (2, "b", "string", 0, 0, 0)]


def test_imported_tables_train_the_models(spark, sf0001, tmp_path):
    files, target = {}, tmp_path / "tables"
    for name in (tables.TRANSACTIONS, tables.IDENTITY):
        files[name] = str(tmp_path / f"{name}.csv")
        tables.read_table(spark, sf0001, name).toPandas().to_csv(files[name], index=False, lineterminator="\n")
    csv_import.import_training_files(spark, files, str(target)).collect()
    os.symlink(tables.table_path(sf0001, tables.FEATURE_MANIFEST), tables.table_path(str(target), tables.FEATURE_MANIFEST))
    quality = training.fraud_model_training(spark, str(target)).collect()
    assert len(quality) == 2 and all(r.train_rows > 0 and r.holdout_rows > 0 for r in quality)
