"""Weather, measurement and song jobs against SQL over the same tables."""

import pytest
from comparison import assert_same_rows, duck

from pallas.plans import records as plan

CASES = [
    (plan.weather_records, plan.WEATHER_RECORDS_SQL),
    (plan.valid_weather_readings, plan.VALID_WEATHER_READINGS_SQL),
    (plan.max_temperature_by_year, plan.MAX_TEMPERATURE_BY_YEAR_SQL),
    (plan.measurement_records, plan.MEASUREMENT_RECORDS_SQL),
    (plan.unflagged_measurements, plan.UNFLAGGED_MEASUREMENTS_SQL),
    (plan.mean_measure_by_keys, plan.MEAN_MEASURE_BY_KEYS_SQL),
    (plan.song_records, plan.SONG_RECORDS_SQL),
    (plan.songs_2000_to_2010, plan.SONGS_2000_TO_2010_SQL),
    (plan.longest_song_per_artist_ranges, plan.LONGEST_SONG_PER_ARTIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
