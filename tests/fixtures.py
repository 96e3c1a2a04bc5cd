"""Small hand-checkable trip inputs shared by the tests."""

import io
import zipfile

# Nine raw trip lines exercising duplicates, fractions, missing ends, a bad
# time and missing ids; the values are made up for the tests.
GOLDEN_HEADER = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
    "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
)
GOLDEN_ROWS = [
    "r1,classic_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,Alpha,100.10,Beta,200.10,40.75,-73.99,40.76,-73.98,member",
    "r1,classic_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,Alpha,100.10,Beta,200.10,40.75,-73.99,40.76,-73.98,member",
    "r2,electric_bike,2024-01-06 09:05:00,2024-01-06 09:20:00,Beta,200.10,Alpha,100.10,40.76,-73.98,40.75,-73.99,member",
    "r2,electric_bike,2024-01-06 09:00:00.900,2024-01-06 09:00:01.100,Alpha,100.10,Beta,200.10,40.7501,-73.99,40.76,-73.98,casual",
    "r3,classic_bike,2024-01-07 23:50:00,2024-01-08 00:10:00,Alpha,100.10,,,40.75,-73.99,,,Member",
    "r4,classic_bike,2024-01-08 10:00:00,2024-01-08 09:59:30,Beta,200.10,Beta,200.10,40.76,-73.98,40.76,-73.98,",
    "r5,classic_bike,not-a-time,2024-01-09 12:00:00,Alpha,100.10,Gamma,300.10,40.75,-73.99,40.70,-74.01,member",
    ",classic_bike,2024-01-10 07:00:00,2024-01-10 07:05:00,,,Beta,200.10,,,40.76,-73.98,member",
    ",classic_bike,2024-01-11 07:00:00,2024-01-11 07:05:00,,,Beta,200.10,,,40.76,-73.98,member",
]


def golden_csv(rows=None) -> str:
    rows = GOLDEN_ROWS if rows is None else rows
    return "\n".join([GOLDEN_HEADER, *rows]) + "\n"


def golden_zip() -> bytes:
    """An archive with rows 1-4 and 5-9 as two headered members, a folder and a note."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("202401-tripdata/", b"")
        zf.writestr("202401-tripdata_1.csv", golden_csv(GOLDEN_ROWS[:4]).encode())
        zf.writestr("202401-tripdata_2.csv", golden_csv(GOLDEN_ROWS[4:]).replace("\n", "\r\n").encode())
        zf.writestr("notes.txt", b"ride_id,not,data\nthis is a note\n")
    return buf.getvalue()
