"""Row numbers and running sums, against plain loops."""

import random
from itertools import groupby

from tessera.operators.ordering import numbered, numbered_as_read, running_sum


def rows(n=500):
    draw = random.Random(5)
    return [(draw.choice(["a", "a", "a", "b", None]), draw.randrange(60), i, draw.randrange(-3, 4)) for i in range(n)]


def by_group(data):
    def key(row):
        return (row[0] is not None, row[0] or "", row[1], row[2])

    return [(name, list(part)) for name, part in groupby(sorted(data, key=key), key=lambda row: row[0])]


def test_numbers_follow_the_order_within_each_group(spark):
    df = spark.createDataFrame(rows(), "team string, time int, id int, step int").repartition(7)
    got = {row.id: (row.number, row.size) for row in numbered(df, ["team"], ["time", "id"]).collect()}
    expected = {row[2]: (i, len(part)) for _, part in by_group(rows()) for i, row in enumerate(part)}
    assert got == expected


def test_without_an_order_rows_are_numbered_by_partition(spark):
    df = spark.range(0, 1000, 1, 7)
    assert all(row.id == row.number and row.size == 1000 for row in numbered(df, [], []).collect())


def test_rows_of_files_are_numbered_in_file_order(spark, tmp_path):
    sizes = (3, 2000, 1, 700)  # larger files are read first
    for name, size in enumerate(sizes):
        (tmp_path / f"{name}.txt").write_text("".join(f"{name} {line:05}\n" for line in range(size)))
    found = numbered_as_read(spark.read.text(str(tmp_path))).orderBy("number").collect()
    assert [row.value for row in found] == sorted(row.value for row in found)
    assert [row.number for row in found] == list(range(sum(sizes)))


def test_running_sums_match_a_loop(spark):
    df = spark.createDataFrame(rows(), "team string, time int, id int, step int").repartition(7)
    expected = {}
    for _, part in by_group(rows()):
        total = 0
        for row in part:
            total += row[3]
            expected[row[2]] = total
    assert {row.id: row.running for row in running_sum(df, ["team"], ["time", "id"], "step").collect()} == expected


def test_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([], "team string, time int, step int")
    assert numbered(df, ["team"], ["time"]).count() == 0
    assert running_sum(df, ["team"], ["time"], "step").count() == 0
