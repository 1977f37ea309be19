"""Column names, declared schemas and table layouts of the inputs and the star schema."""

from pyspark.sql import types as T

PLAY_PAGE = "NextSong"

CATALOG_FIELDS = [
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("duration", T.DoubleType()),
    ("year", T.LongType()),
    ("num_songs", T.LongType()),
]

# Typed song catalog as stored in the lake: one record per song file, with the file's track id.
SONG_CATALOG = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + [T.StructField(n, t) for n, t in CATALOG_FIELDS]
)

LOG_FIELDS = [
    ("ts", T.LongType()),
    ("userId", T.StringType()),
    ("sessionId", T.LongType()),
    ("itemInSession", T.LongType()),
    ("page", T.StringType()),
    ("auth", T.StringType()),
    ("method", T.StringType()),
    ("status", T.LongType()),
    ("level", T.StringType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("gender", T.StringType()),
    ("location", T.StringType()),
    ("userAgent", T.StringType()),
    ("registration", T.LongType()),
    ("song", T.StringType()),
    ("artist", T.StringType()),
    ("length", T.DoubleType()),
]

# Typed activity log: one row per logged app event.
LISTEN_LOG = T.StructType([T.StructField(n, t) for n, t in LOG_FIELDS])

# Raw log files, one row per physical line.
LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Raw catalog files, one row per file.
CATALOG_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

INPUT_SCHEMAS = {
    "song_catalog": SONG_CATALOG,
    "listen_log": LISTEN_LOG,
    "log_lines": LOG_LINES,
    "catalog_files": CATALOG_FILES,
}

# Star-schema output columns, in the order the tables are written.
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration", "artist_name"]
ARTISTS_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USERS_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "week_day"]
SONGPLAYS_COLUMNS = [
    "start_time", "userId", "level", "song_id", "artist_id", "sessionId", "location", "userAgent",
]

# Directory name and partition columns of each star-schema table.
STAR_LAYOUT = {
    "songs": ("songs_table.parquet", ["year", "artist_id"]),
    "artists": ("artists_table.parquet", []),
    "users": ("users.parquet", []),
    "time": ("time_table.parquet", ["year", "month"]),
    "songplays": ("song_plays.parquet", []),
}
