"""An upsert shuffles only the changed rows, regardless of partition size."""

from tests.shuffles import traffic, session_without_broadcast_joins
from viewtrail.sources.store import Store
from viewtrail.sources.upserts import KeyedTable


def test_upsert_does_not_shuffle_unchanged_rows(spark, store):
    session = session_without_broadcast_joins(spark)
    table = KeyedTable(Store(session, store.root), "amounts", ("id",), ("part",))
    df = session.range(20_000).selectExpr("id", "0 AS amount", "int(id % 2) AS part")
    table.overwrite(df)
    with traffic(session) as metrics:
        table.upsert(df.where("id < 10").replace(0, 1, "amount"))
    assert metrics.shuffled_rows < 500
    assert tuple(table.rows().selectExpr("count(*)", "sum(amount)").first()) == (
        20_000,
        10,
    )
