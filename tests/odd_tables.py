"""Small input tables covering edge cases. All data, including the corrupted lines, is synthetic."""

import math
import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwing.sources.tables import SCHEMAS

POSTINGS_TYPE = pa.list_(pa.struct({"book": pa.string(), "weight": pa.float64()}))
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "array": POSTINGS_TYPE,
}
ARROW_SCHEMAS = {
    name: pa.schema(
        {
            column: ARROW_TYPES[type_name]
            for column, type_name in re.findall(r"(\w+) (\w+)", schema)
        }
    )
    for name, schema in SCHEMAS.items()
}

# DST starts on this day in Chicago, the test session's time zone: clocks jump from 02:00 to 03:00.
BASE_TIME = datetime(2007, 3, 11)


def offset_time(hours=0, minutes=0, microseconds=0):
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(
        hours=hours, minutes=minutes, microseconds=microseconds
    )


def make_input_table(table_name, records):
    """Build an Arrow table from tuples, using the schema of the named input table."""
    schema = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def make_flight_line(month, delay, origin, flight_number=0, width=29):
    """Build a flight CSV line with only the fields relevant to the tests populated."""
    fields = [
        "2007",
        month,
        *[""] * 7,
        str(flight_number),
        *[""] * 5,
        delay,
        origin,
        *[""] * 20,
    ]
    return ",".join(fields[:width])


def _make_flight_lines():
    delays = ["15", "-5", "NA", "", "0", "00", "0.0", "+5", " 5", "5 ", "\t5"]
    delays += ["na", "1e3", "2.50", "5.", "\u0665", "7\n"]
    months = ["1", "01", "12", "13", "0", "NA", "", " 1", "001"]
    origins = [
        "IAH",
        "iah",
        " IAH",
        '"ORD"',
        "",
        "NA",
        "A\tB\\t",
        "\u00c5RE",
        "\ufeffX",
    ]
    base_lines = [
        "Year,Month,Day",
        *(make_flight_line("1", delay, "IAH") for delay in delays),
        *(make_flight_line(month, "3", "SFO") for month in months),
        *(make_flight_line("2", "3", origin) for origin in origins),
        "",
        "Year",
        "Years" + make_flight_line("3", "9", "ORD"),
        make_flight_line("3", "9", "ORD").replace("2007", "Year"),
        *(make_flight_line("4", "9", "ORD", width=width) for width in (16, 17, 18, 30)),
        make_flight_line("4", "9", "", width=17),
        make_flight_line("5", "9", "X month 4"),
        make_flight_line("4 month 5", "0", "X"),
    ]
    lines_by_file = {
        "b.csv": base_lines,
        "a.csv": base_lines[1:4] * 2,
        "c.csv": ["", "cut,off"],
        "d.csv": base_lines[3:9],
    }
    lines_by_file["B.csv"] = base_lines[:2]
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_flights():
    records = [
        (offset_time(1, 30), offset_time(169, 30), "A", "N1", "AAA", "BBB", 5),
        (offset_time(2, 30), offset_time(170, 30, 1), "A", "N1", "BBB", "AAA", 5),
        (offset_time(2, 30), offset_time(3), None, "N1", "AAA", "CCC", 2**31 - 1),
        (offset_time(14, 30), offset_time(15), "B", "N1", "CCC", "AAA", 7),
        (offset_time(26, 30, 1), offset_time(27), "B", "N1", "AAA", None, 7),
        (offset_time(3, 30), offset_time(4), "B", None, "AAA", "AAA", 2**31 - 1),
        (offset_time(4, 30, 1), offset_time(5), "B", None, "AAA", "AAA", 1),
        (offset_time(5), offset_time(900), "NEVER LATE", "N2", "QUIET", "AAA", None),
        (offset_time(-400_000), offset_time(1), "A", "N3", "", "AAA", 1),
    ]
    rng = random.Random(5)
    for _ in range(400):
        sched_dep = offset_time(
            rng.choice([-8760, 0, 0, 8784, 17_544]) + rng.randrange(48),
            rng.choice([0, 0, 20, 59]),
        )
        records.append(
            (
                sched_dep,
                sched_dep + timedelta(hours=rng.choice([1, 1, 168, 500])),
                rng.choice(["A", "B", "b", None]),
                rng.choice(["HOT", "HOT", "N4", "N5", None]),
                rng.choice(["HUB", "HUB", "HUB", "hub", "DDD", None]),
                rng.choice(["HUB", "HUB", "HUB", "DDD", None]),
                rng.choice([None, -3, 0, 1, 9, 40, 1440]),
            )
        )
    flights = [(flight_id, *flight) for flight_id, flight in enumerate(records, 1)]
    return flights + flights[::7] + flights[:1] * 30


def _make_corrections():
    corrections = [
        (1, 1, offset_time(9), False, offset_time(1), "NEW", 0),
        (2, 1, offset_time(8), True, offset_time(1), None, None),
        (3, 2, offset_time(8), False, offset_time(2), "TIE LOSES", 1),
        (4, 2, offset_time(8), False, offset_time(2, 30), None, None),
        (5, 3, offset_time(8), True, offset_time(2), "GONE", 1),
        (6, 9001, offset_time(8), False, offset_time(2), " new ", -4),
        (7, 9002, offset_time(8), True, offset_time(2), "NEVER", 1),
        (9, 4, offset_time(1), True, offset_time(2), "GONE", 1),
        (8, 4, offset_time(2, 30), False, offset_time(2), "BACK", 1),
    ]
    return corrections + corrections[:3]


WORDS = [
    "cat",
    "dog",
    "fish",
    "owl",
    "ant",
    "bee",
    "elk",
    "fox",
    "the",
    "42",
    "caf",
    "k",
    "unused",
]


def _make_book_files():
    line_break_text = "cat the\r\nthe dog\rthe\x0bthe\x0cthe\x1cthe\x1dthe\x1ethe\x85the\u2028the\u2029the\x1fthe the\n\n"
    texts = {
        "/lib/a/10.txt": "The cat and the dog.\nThe cat sat",
        "/lib/a/9.txt": "Dog, dog -- don't bite 42 1st",
        "/lib/b/9.txt": "the the the owl",
        "/lib/a/pipe.txt": "cat|dog fish | fish fish",
        "/lib/a/breaks.txt": line_break_text,
        "/lib/a/empty.txt": "",
        "/lib/b/null.txt": None,
        "/lib/b/blank.txt": " \t\u00a0\u3000",
        "/lib/b/one break.txt": "\n",
        "/lib/b/stop only.txt": "the and",
        "/lib/b/alone.txt": "zebra",
        '/lib/b/it\'s "a:b", c+d 100%\\.txt': "\ufeffcaf\u00e9 \u212aat \u212a F\u0130SH\u200bcat\u2003dog\u180eowl",
        "/lib/c/\uff5e.txt": "cat dog dog",
        "/lib/c/\U0001f408.txt": "cat dog dog",
        "/lib/c/\u00e9\n.txt": "\u0436\u0431 \U0001f408 cat " + "x" * 5000,
        "no folder.txt": "ant " + "pad " * 24,
        "/root.txt": "ant " + "pad " * 9,
        "/lib/lone/": "fox",
    }
    texts |= {f"/lib/copies/copy {i}.txt": "bee elk bee cat" for i in range(13)}
    rng = random.Random(3)
    for i in range(12):
        words = rng.choices(
            [*WORDS[:6], "and", "\n", "pad", "pad"], k=rng.randrange(1, 60)
        )
        texts[f"/lib/drawn/d{i}.txt"] = " ".join(words) + " filler" * rng.choice(
            [0, 900]
        )
    return list(texts.items())


def _make_book_updates():
    updates = [
        (1, "/lib/a/10.txt", offset_time(5), False, "owl owl cat"),
        (2, "/lib/a/10.txt", offset_time(4), True, None),
        (3, "/lib/b/9.txt", offset_time(4), True, "text of a delete cat"),
        (4, "/lib/new/pipe.txt", offset_time(4), False, "tie loses dog"),
        (5, "/lib/new/pipe.txt", offset_time(4), False, "tie wins bee"),
        (6, "/lib/unknown.txt", offset_time(4), True, None),
        (8, "/lib/copies/copy 1.txt", offset_time(1), True, None),
        (
            7,
            "/lib/copies/copy 1.txt",
            offset_time(2, 30),
            False,
            "bee elk bee cat " * 3,
        ),
        (9, "/lib/copies/copy 2.txt", offset_time(1), False, None),
        (10, "/lib/copies/copy 3.txt", offset_time(1), True, None),
        (11, "/lib/a/empty.txt", offset_time(1), False, "fox fox"),
        (12, "/lib/new/12", offset_time(1), False, "elk"),
    ]
    return updates + updates[:4]


INDEX_LINES = [
    "(u'cat', {u'a.txt': 0.4, u'c.txt': 0.2})",
    "(u'cat', {u'a.txt': 0.4, u'c.txt': 0.2})",
    "('dog', {'a.txt': 2.5e-05, \"o'k.txt\": 2.5E-5, 'c.txt': 1, 'a.txt': .5})",
    r"""(u'', {u'x\': 1, "y}.txt': 0.5, u'back\\slash\\': 0., u'a.txt': -1.5})""",
    r"(u'caf\xe9', {u'\u0436\U0001f408\t\101\0\ufeff.txt': 0.25, u'\\u0041': 0.125, u'': 3})",
    "  ( U\"a:b\" , { 'a' : 1 , 'b:c' :+2 , 'a:b':3, 'c':4, 'u': 5, '\u00e9 ': 6, } , ) ",
    r"(u'\N{BULLET}', {u'\N{latin small letter e with acute}': 0.5, u'\\N{BULLET}\N{CJK UNIFIED IDEOGRAPH-4E2D}': 1})",
    r"(u'owl', {u'\N{NO SUCH CHARACTER}': 0.1, u'c.txt': 0.2})",
    r"(u'owl', {u'\N': 0.1, u'c.txt': 0.2})",
    "(u'huge', {u'a.txt': 1e999, u'd.txt': 0.5})",
    "(u'owl # part 1 of 2', {u'a.txt': 0.5, u'# part 1 of 2': 0.5})",
    "(u'owl', {})",
    "(u'owl', {u'solo.txt': 1.0})",
    "(u'owl', {u'a.txt': None, u'c.txt': 0.2})",
    "(u'owl', {u'a.txt': '0.1', u'c.txt': 0.2})",
    "(u'owl', {u'a.txt': True, u'c.txt': 0.2})",
    "(u'owl', {u'a.txt': nan, u'c.txt': 0.2})",
    "(u'owl', {u'a.txt': 0.1 u'c.txt': 0.2})",
    r"(u'owl', {u'bad\x4': 0.1, u'c.txt': 0.2})",
    "(u'owl', {u'a.txt': 0.1, u'c.txt': 0.2}",
    "(u'owl', {u'a.txt': 0.1, u'c.txt': 0.2}, 3)",
    "(u'owl', {u'a.txt': 0.1, u'c.txt': 0.2}) and more",
    "(u'owl', {u'a.txt': len('code'), u'c.txt': 0.2})",
    "",
    "a stray log line",
]


def _make_index_rows():
    rows = [
        (
            "/x/1",
            offset_time(1),
            "cat",
            [("a", 0.5), ("b", 0.25), ("a", 0.75), ("b", None), (None, 0.5), None],
        ),
        (
            "/x/1",
            offset_time(1),
            "dog",
            [
                ("a", 0.5),
                ("b", math.nan),
                ("c", math.inf),
                ("d", 0.0),
                ("e", -math.inf),
            ],
        ),
        (
            "/x/1",
            offset_time(1),
            "",
            [("a:b", 1.0), ("c", 1.5), ("a", -0.5), ("b:c", 0.125)],
        ),
        (
            "/x/1",
            offset_time(1),
            "cat",
            [("a", 0.125), ("\U0001f408", 0.3), ("\uff5e", 0.7)],
        ),
        ("/x/1", offset_time(1), "owl", None),
        ("/x/1", offset_time(1), "ant", []),
        ("007", offset_time(1), "cat", [("a", 0.1), ('q"\\', 0.2)]),
        ("", offset_time(2), "dog", [("a", 0.01), ("", 0.6)]),
        ("\u00e9=%20", offset_time(0), "dog", [("a", 0.9), ("z", 0.4)]),
        ("/x/empty", offset_time(3), "dog", None),
    ]
    return rows + rows[:2]


def _make_vocabulary_lines():
    edge_case_lines = [
        "('cat', 1)",
        "(u'', 1)",
        "('Pad', 1)",
        "",
        'u"o\'k"',
        r"'v\xe9lo'",
    ]
    return list(enumerate([f"(u'{word}', 3)" for word in WORDS] + edge_case_lines, 1))


def _make_requests():
    texts = [
        "cat",
        "CAT, cat!",
        "dog cat",
        "cat dog zzz",
        "the",
        "unused",
        "unused cat",
        "zzz",
        "",
        None,
        "bee elk 42",
    ]
    texts += [
        "the the",
        "THE cat -- and the",
        "dog the cat sat",
        "1st the",
        "pad pad pad",
        "bee elk cat",
    ]
    requests = list(enumerate([*texts, " ".join(WORDS), "\u212a caf\u00e9"]))
    return requests + requests[:3]


TABLES = {
    "flights": _make_flights(),
    "flight_lines": _make_flight_lines(),
    "flight_corrections": _make_corrections(),
    "book_files": _make_book_files(),
    "book_updates": _make_book_updates(),
    "book_subjects": [
        *((f"copy {i}.txt", "insects") for i in range(13)),
        *(
            (book, "pets")
            for book in (
                "10.txt",
                "10.txt",
                "9.txt",
                "\uff5e.txt",
                "empty.txt",
                "pipe.txt",
            )
        ),
        ("absent.txt", "pets"),
        ("pipe.txt", "fish"),
        ("9.txt", None),
        ("null.txt", None),
    ],
    "documents": [(i - 2, text) for i, (_, text) in enumerate(_make_book_files())],
    "stop_words": [
        *(
            (word, "base")
            for word in ("the", "and", "the", "don", "t", "don't", "Cat", "dog ")
        ),
        ("fish", "extra"),
        ("and", "extra"),
        ("owl", "other"),
    ],
    "vocabulary_lines": _make_vocabulary_lines(),
    "index_lines": [
        (name, line_no, line)
        for name in ("/x/1", "")
        for line_no, line in enumerate(INDEX_LINES, 1)
    ],
    "index_rows": _make_index_rows(),
    "search_requests": _make_requests(),
}


def write_tables(output_dir, tables):
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in ARROW_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir):
    """Write ``TABLES`` to ``output_dir``."""
    return write_tables(output_dir, TABLES)
