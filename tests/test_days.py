from boardwatch.days import Calendar
from tests.support import assert_rows_equal, day, frame

CALENDAR = Calendar([day(5), day(1), None, day(2), day(5)])


def test_before_and_after_skip_missing_dates():
    assert [CALENDAR.before(day(n)) for n in (1, 2, 4, 5, 9)] == [
        None,
        *map(day, (1, 2, 2, 5)),
    ]
    assert [CALENDAR.after(day(n)) for n in (0, 2, 3, 5)] == [
        *map(day, (1, 5, 5)),
        None,
    ]
    assert CALENDAR.before(None) is CALENDAR.after(None) is None


def test_ranges_and_set_operations():
    assert (
        CALENDAR.between(day(2), None)
        == CALENDAR - [day(1)]
        == Calendar([day(2), day(5)])
    )
    assert CALENDAR.filled() == CALENDAR | [day(3), day(4)]
    assert CALENDAR & [day(2), day(3)] == Calendar([day(2)])
    assert not Calendar().filled()


def test_filters_rows_and_adds_adjacent_dates(spark):
    df = frame(spark, "snapshot_date DATE", [(day(2),), (day(3),), (None,)])
    assert Calendar.of(df) == Calendar([day(2), day(3)])
    assert_rows_equal(df.where(CALENDAR.holds()), [(day(2),)])
    assert_rows_equal(df.where(Calendar().holds()), [])
    assert_rows_equal(CALENDAR.attach(df), [(day(2), day(1), day(5))])


def test_found_in_has_no_lookback_limit(spark):
    df = frame(
        spark, "snapshot_date DATE", [(day(n),) for n in (0, 1, 179, 180, 200, 201)]
    )
    found_dates = Calendar(map(day, range(1, 201))).found_in(df)
    assert list(found_dates) == [day(200), day(180), day(179), day(1)]
