"""Jobs without a SQL statement: held-out quality and generation laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from spokewise.jobs import generate, models
from spokewise.operators import search
from spokewise.sinks.search_index import SearchIndex


def _test_rows(data_root):
    t = pq.read_table(os.path.join(data_root, "sf0.01", "trips.parquet"),
                      columns=["trip_id", "duration_sec", "start_date", "subscriber_type"]).to_pandas()
    t = t[t.start_date.notna()]
    day = t.start_date.dt.tz_convert("UTC").dt.day
    return t[day <= 24], t[day >= 25]


def test_duration_model_beats_median_on_later_days(spark, data_root):
    train, test = _test_rows(data_root)
    median = train[train.duration_sec.between(1, 86_400)].duration_sec.median()
    pred = models.trip_duration_model(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert len(pred) == len(test) and pred.predicted_duration_sec.notna().all()
    p = pred.groupby("trip_id").predicted_duration_sec.first()
    ok = test[test.duration_sec.between(1, 86_400)]
    mae = np.abs(ok.duration_sec - ok.trip_id.map(p)).mean()
    assert mae <= 0.8 * np.abs(ok.duration_sec - median).mean()


def test_classifier_ranks_subscribers_on_later_days(spark, data_root):
    _, test = _test_rows(data_root)
    label = test.subscriber_type.str.strip().str.lower()
    test = test[label.isin(["subscriber", "customer"])]
    y = (test.subscriber_type.str.strip().str.lower() == "subscriber").astype(int).values
    scores = models.subscriber_type_classifier(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert len(scores) == len(test) and scores.p_subscriber.between(0, 1).all()
    s = test.trip_id.map(scores.groupby("trip_id").p_subscriber.first())
    r = pd.Series(s.values).rank().values
    npos, nneg = y.sum(), len(y) - y.sum()
    auc = (r[y == 1].sum() - npos * (npos + 1) / 2) / (npos * nneg)
    assert auc >= 0.62


def _laws(df):
    for r in df.itertuples():
        assert r.name and r.street and r.city and r.state
        assert 18 <= r.age <= 80 and len(r.zip) == 5 and r.zip.isdigit()
        assert -180 <= float(r.lng) <= 180 and -90 <= float(r.lat) <= 90


def test_generated_csv_and_envelope(spark, small):
    a = generate.people_csv_generate(spark, small, n=40, seed=3).toPandas()
    b = generate.people_csv_generate(spark, small, n=40, seed=3).toPandas()
    c = generate.people_csv_generate(spark, small, n=40, seed=4).toPandas()
    assert len(a) == 40 and a.sort_values(list(a.columns)).equals(b.sort_values(list(b.columns)))
    assert not a.sort_values(list(a.columns)).reset_index(drop=True).equals(c.sort_values(list(c.columns)).reset_index(drop=True))
    _laws(a)
    env = generate.people_json_envelope(spark, small, n=25, seed=3).toPandas()
    assert sorted(env.position) == list(range(25))
    _laws(env)


def test_generated_users_are_findable_by_city(spark, small, scratch):
    people = generate.generate_people(spark, small, n=30, seed=5, start=1)
    index = SearchIndex(spark, os.path.join(scratch, "users"))
    index.add(people.selectExpr("'users' AS _index", "id AS _id", "name", "street", "city", "zip"))
    for row in index.documents("users").collect():
        hits = {r._id for r in search.match(index, "users", "city", row.city).collect()}
        assert row._id in hits
    jobs_docs = generate.users_index_generate(spark, small, n=12).collect()
    assert len(jobs_docs) == 12 and {r._index for r in jobs_docs} == {"users"}
