"""Raw JSON folders: log files and catalog files read from disk, and the command-line refresh."""

import json
import os

from starmart import cli
from starmart.sources.rawjson import catalog_records, log_records, read_catalog_dir, read_log_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _event(ts, user, session, item, page="NextSong", song="Intro", artist="Band"):
    return {
        "ts": ts, "userId": user, "sessionId": session, "itemInSession": item, "page": page,
        "auth": "Logged In", "method": "PUT", "status": 200, "level": "free", "firstName": "A",
        "lastName": "B", "gender": "F", "location": "Town, QX", "userAgent": "agent",
        "registration": 1, "song": song, "artist": artist, "length": 200.5,
    }


def _log_folder(root):
    # made-up log lines for the test: one truncated line, one blank line, a quoted ts, a
    # misspelled key, Windows line ends in the second file, and a non-JSON file to skip
    day1 = [
        json.dumps(_event(1767484800123, "7", 1, 0)),
        '{"ts": 17674848',
        "",
        json.dumps({**_event(1767484801000, "7", 1, 1), "ts": "1767484801000"}),
    ]
    day2 = [
        json.dumps(_event(1767571200000, "8", 2, 0, song="Café", artist="Ñu"), ensure_ascii=False),
        json.dumps({k if k != "userId" else "userid": v for k, v in _event(1767571201000, "8", 2, 1).items()}),
    ]
    _write(f"{root}/log_data/2027/01/2027-01-04-events-0001.json", "\n".join(day1) + "\n")
    _write(f"{root}/log_data/2027/01/2027-01-05-events-0001.json", "\r\n".join(day2) + "\r\n")
    _write(f"{root}/log_data/2027/01/README.txt", "rotated files\n")
    return f"{root}/log_data", day1, day2


def test_log_folder_keeps_every_line_with_its_number(spark, tmp_path):
    folder, day1, day2 = _log_folder(str(tmp_path))
    lines = read_log_dir(spark, folder)
    got = sorted((os.path.basename(f), n, text) for f, n, text in lines.collect())
    want = sorted(
        [("2027-01-04-events-0001.json", i + 1, t) for i, t in enumerate(day1)]
        + [("2027-01-05-events-0001.json", i + 1, t) for i, t in enumerate(day2)]
    )
    assert got == want
    records, quarantine = log_records(lines)
    recs = {(os.path.basename(r.file_name), r.line_no): r for r in records.collect()}
    assert set(recs) == {
        ("2027-01-04-events-0001.json", 1), ("2027-01-04-events-0001.json", 4),
        ("2027-01-05-events-0001.json", 1), ("2027-01-05-events-0001.json", 2),
    }
    assert recs[("2027-01-04-events-0001.json", 4)].ts == 1767484801000
    assert recs[("2027-01-05-events-0001.json", 1)].song == "Café"
    assert recs[("2027-01-05-events-0001.json", 2)].userId is None
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 3]


def _catalog_folder(root):
    # made-up catalog files for the test: nested by letters of the track id, one pretty-printed,
    # one with quoted numbers, one truncated, and a listing that is not JSON
    def song(song_id, title, artist_id, artist_name, year=2001, duration=201.5):
        return {
            "num_songs": 1, "artist_id": artist_id, "artist_latitude": None,
            "artist_longitude": None, "artist_location": "", "artist_name": artist_name,
            "song_id": song_id, "title": title, "duration": duration, "year": year,
        }

    _write(f"{root}/song_data/A/B/C/TRABCAA0001.json", json.dumps(song("SOAAA", "Intro", "ARX", "Band")))
    _write(f"{root}/song_data/A/B/D/TRABDAA0002.json", json.dumps(song("SOBBB", "Café", "ARY", "Ñu"), indent=2))
    _write(
        f"{root}/song-data/datafile/A/B/E/TRABEAA0003.json",
        json.dumps({**song("SOCCC", "Other", "ARZ", "Solo"), "year": "1999", "duration": "180.25"}),
    )
    _write(f"{root}/song_data/A/B/F/TRABFAA0004.json", '{"song_id": "SODDD", "title": "Cut')
    _write(f"{root}/song_data/A/B/F/listing.txt", "TRABFAA0004.json\n")
    return root


def test_catalog_folder_reads_files_at_any_depth(spark, tmp_path):
    root = _catalog_folder(str(tmp_path))
    files = read_catalog_dir(spark, root)
    assert files.count() == 4
    records, quarantine = catalog_records(files)
    got = {r.track_id: r for r in records.collect()}
    assert set(got) == {"TRABCAA0001", "TRABDAA0002", "TRABEAA0003"}
    assert got["TRABEAA0003"].year == 1999 and got["TRABEAA0003"].duration == 180.25
    assert got["TRABDAA0002"].title == "Café"
    assert [os.path.basename(r.path) for r in quarantine.collect()] == ["TRABFAA0004.json"]


def test_command_line_refresh_from_json_folders(spark, tmp_path):
    logs, _, _ = _log_folder(str(tmp_path / "logs"))
    cat = _catalog_folder(str(tmp_path / "catalog"))
    out = str(tmp_path / "star")
    counts = dict(cli.run(spark, ["--catalog", cat, "--log", logs, "--out", out]))
    # four plays in four distinct seconds by users 7, 8 and one whose key is misspelled (null);
    # by title, the three "Intro" plays match SOAAA and the "Café" play matches SOBBB
    assert counts == {"songs": 3, "artists": 3, "users": 3, "time": 4, "songplays": 4}
    again = dict(cli.run(spark, ["--catalog", cat, "--log", logs, "--out", out]))
    assert again == counts
