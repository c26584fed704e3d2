from clickweave.operators import rates, samples

COLS = ("hour_key long, user_id long, action string, strategy_id string, ext_info string, gender long, age long, "
        "item_id long, city_id long, age_band string, platform string")
OK_EXT = '{"behavior_type": 0}'


def _row(action, item, user=1, ext=OK_EXT, hour=2024031510, gender=1, band="24-30"):
    return (hour, user, action, "", ext, gender, 25, item, 10, band, "WEB")


def test_label_samples_keeps_repeats_and_drops_clicked(spark):
    # Made-up log rows; one exposure carries deliberately broken JSON.
    rows = [_row("0X8A02", 100), _row("0X8A05", 100), _row("0X8A05", 200), _row("0X8A05", 200),
            _row("0X8A05", 300, ext="{bad"), _row("0X8A05", None)]
    df = spark.createDataFrame(rows, COLS)
    got = sorted((r.item_id or 0, r.label) for r in samples.label_samples(df).collect())
    assert got == [(0, 0), (100, 1), (200, 0), (200, 0)]


def test_unclicked_exposures_ignore_validity(spark):
    rows = [_row("0X8A02", 100, hour=2024031523), _row("0X8A05", 100, hour=2024031501),
            _row("0X8A05", 200, ext=None)]
    got = [r.item_id for r in samples.unclicked_exposures(spark.createDataFrame(rows, COLS)).collect()]
    assert got == [200]


def test_click_rate_cells(spark):
    rows = ([_row("0X8A02", 1)] * 2 + [_row("0X8A01", 1)] * 4 + [_row("0X8A01", 2, gender=2)] * 3
            + [_row("0X8A02", 1, band="1-11")])
    e = spark.createDataFrame(rows, COLS)
    channels = spark.createDataFrame([(1, 10, "c1", "s1"), (2, 20, "c2", "s2")],
                                     "item_id long, channel_id long, content_id string, source_id string")
    got = [(r.channel_id, r.gender, r.rate) for r in rates.click_rate(e, channels, 20240315).collect()]
    assert got == [(10, 1, 0.5)]


def test_rates_count_items_in_two_channels_twice(spark):
    rows = [_row("0X8A02", 1), _row("0X8A01", 1)]
    e = spark.createDataFrame(rows, COLS)
    channels = spark.createDataFrame([(1, 10, "c1", "s1"), (1, 11, "c1", "s1"), (1, 11, "c1", "s1")],
                                     "item_id long, channel_id long, content_id string, source_id string")
    got = sorted((r.channel_id, r.clicks) for r in rates.click_counts(e, channels).collect())
    assert got == [(10, 1), (11, 1)]
