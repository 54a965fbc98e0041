"""Small frames of trips and small files for tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from spokewise import schemas


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def trips_frame(spark, rows):
    """Trips with the declared schema from (trip_id, duration, start, station[, end_station, bike]) tuples."""
    full = []
    for r in rows:
        trip_id, duration, start, station = r[:4]
        end_station = r[4] if len(r) > 4 else None
        bike = r[5] if len(r) > 5 else None
        start_ts = ts(start) if start else None
        values = {c: None for c in schemas.TRIPS_COLUMNS}
        values.update(trip_id=trip_id, duration_sec=duration, start_date=start_ts, start_station_id=station,
                      end_station_id=end_station, bike_number=bike,
                      end_date=start_ts + dt.timedelta(seconds=duration or 0) if start_ts else None)
        full.append(tuple(values[c] for c in schemas.TRIPS_COLUMNS))
    return spark.createDataFrame(full, schemas.TRIPS_SCHEMA)


def write_texts(root: str, texts) -> None:
    """Write (path, text) pairs as files under ``root``, byte for byte."""
    for name, text in texts:
        target = Path(root, name)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
