"""Small random tables of edge cases: nulls, duplicates, ties, late rows, malformed records and a hot key.

All keys, message bodies, error messages and files are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import json
import random

from tests.helpers import at
from tests.pdf_samples import assemble, make_page_objects, stream, make_text_pdf

HOT_KEY = "hot/again.pdf"
KEYS = [
    HOT_KEY,
    *(
        "a.pdf",
        "A.pdf",
        "a.PDF",
        " a.pdf",
        "a.pdf\n",
        "x/a.pdf",
        "x/a",
        "x",
        "/x/a.pdf",
        "x//a.pdf",
        "x/",
        "../up.pdf",
    ),
    *(
        "x/*.pdf",
        "x/[1].pdf",
        "x/%41.pdf",
        "x/_b.pdf",
        "x/.c.pdf",
        'x/"q", r.pdf',
        "x/b\\c.pdf",
        "x/a.pdf.pdf",
    ),
    *(
        "é/é.pdf",
        "é/e\u0301.pdf",
        "y/📎.pdf",
        "y/～.pdf",
        "y/tab\t.pdf",
        "y/" + "ü" * 200 + ".pdf",
        "0",
        "[]",
    ),
    *[f"{'xyz'[number % 3]}/{number % 2}/doc{number}.pdf" for number in range(30)],
]
CHUNKS = [
    f"page-chunks/{name}.parquet" for name in ["A", "a", "é", "📎", "～", *range(35)]
]
STATUSES = ["done", "done", "done", "failed", "processing", "DONE", "", None]
ERRORS = [
    None,
    "",
    "upload failed: 503",
    "Upload failed",
    "no 'a' or 'b' at 12\r\n in 'x'",
    "it's 7",
    "🧩" * 1_100,
]
TIMES = [
    "2025-03-05T06:26:38.317909Z",
    "2025-03-09T02:30:00Z",
    "2025-03-20T00:00:00Z",
    "2025-02-30T00:00:00Z",
]
TIMES += [
    "2025-03-05T06:26:38.317Z",
    "2025-03-05T24:00:00Z",
    "2025-03-05T06:26:38Z\n",
    "1741000000",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "\f",
    "null",
    "12",
    '"a.pdf"',
    '["a.pdf"]',
    "{bad",
    "{'key': 'a.pdf'}",
    "NaN",
]
MALFORMED_BODIES += [
    '{"key": "a.pdf",}',
    '{"key": "a.pdf"} x',
    '{"key": "a.pdf"}{"key": "b"}',
    '{"key": NaN}',
    "1,2",
]
MALFORMED_BODIES += [
    '{"s3_key": ""}',
    '{"s3_key": 7}',
    '{"s3_key": true}',
    '{"S3_KEY": "a.pdf"}',
    '{"s3_keys": [null]}',
]
MALFORMED_BODIES += [
    '{"s3_key": {"a": 1, "a": 2}, "key": "a.pdf"}',
    '{"s3_keys": ["a.pdf", 1]}',
    '{"s3_keys": [["a"]]}',
]


class _TestDataGenerator(random.Random):
    def key(self) -> str:
        return HOT_KEY if self.random() < 1 / 3 else self.choice(KEYS)

    def time(self) -> dt.datetime:
        """Return a random timestamp near a minute, day or week boundary, with frequent ties."""
        boundary = self.choice(
            [0, 300, 3_600, 86_400, 86_400, 4 * 86_400, 7 * 86_400, 8 * 86_400]
        )
        return at(
            boundary
            + 15 * self.randint(0 if boundary == 0 else -8, 8)
            + self.choice([0, 0, 0, 0.000001, 0.5])
        )

    def with_copies(self, records: list[tuple]) -> list[tuple]:
        records = (
            records + self.choices(records, k=len(records) // 5) + records[:1] * 20
        )
        return self.sample(records, len(records))

    def work_body(self) -> str | None:
        key = self.key()
        keys = [self.key() for _ in range(self.randint(1, 4))]
        job = {"job_id": self.choice([7, "7", "", "j", None, 1.0, True, -3, 10**25])}
        uri = (
            self.choice(
                [
                    "s3://example-intake/",
                    "example-intake/",
                    "S3://example-intake/",
                    "s3://s3://",
                    "",
                ]
            )
            + key
        )
        variants = [
            {"s3_keys": keys} | job,
            {"s3_keys": keys, "s3_key": "unused"},
            {"s3_keys": self.choice([None, False, 0, 0.0, "", [], {}]), "key": key}
            | job,
            {"s3_keys": key},
            {"s3_keys": ["", key]},
            {"s3Uri": self.choice(["", None, uri]), "s3_uri": uri},
            {"nested": {"key": "unused"}, "s3_key": key},
        ]
        json_body = json.dumps(
            self.choice(variants),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        duplicate_field_body = f' {{"s3_key": "unused", "s3_key": {json.dumps(key)}}}\n'
        return self.choice(
            [json_body] * 5
            + [key, duplicate_field_body]
            + self.sample(MALFORMED_BODIES, 2)
        )

    def chunk_body(self) -> str | None:
        return self.choice(
            [json.dumps({"s3_key": self.choice([*CHUNKS, "gone"])})] * 3
            + [self.choice(MALFORMED_BODIES)]
        )

    def attributes(self) -> dict | None:
        receive_count = self.choice(
            [
                "0",
                "1",
                "1",
                "2",
                "3",
                "007",
                "x",
                "",
                "-1",
                "2\n",
                "1234567890",
                "٢",
                None,
            ]
        )
        sent_at = self.choice(
            [str(int(self.time().timestamp() * 1_000))] * 5
            + ["5", "1" * 14, "soon", None]
        )
        values = {
            "approximate_receive_count": receive_count,
            "sent_timestamp": sent_at,
            "sender_id": self.choice(["s", "", None]),
        }
        return self.choice([values] * 9 + [None])

    def pdf(self) -> bytes:
        contents = [
            b"BT (page %d \\(\\200\\)) Tj [(a) -9 <62>] TJ ET" % self.randrange(99),
            b"/Im1 Do",
            b"",
            b"( ) Tj",
        ]
        objects = make_page_objects(
            *self.choices(contents, k=self.choice([0, 1, 1, 2, 3, 6]))
        )
        valid = assemble(objects)
        revised = assemble({11: stream(b"(revised) Tj /Im1 Do")}, base=valid)
        encrypted = assemble(objects, b"/Encrypt 9 0 R")
        undecodable = assemble(
            make_page_objects(b"", b"") | {13: stream(b"junk", b"/Filter /FlateDecode")}
        )
        return self.choice(
            [valid] * 8 + [revised, b"", b"<html>", valid[:-20], encrypted, undecodable]
        )

    def payload(self) -> bytes:
        page = make_text_pdf(self.choice("ab"))
        valid = gzip.compress(page, mtime=self.randrange(9))
        large = gzip.compress(self.randbytes(70_000))
        invalid = [
            b"",
            page,
            valid[:-3],
            valid[:-5] + b"?????",
            gzip.compress(valid),
            gzip.compress(make_text_pdf("a", "b")),
        ]
        return self.choice([valid] * 20 + [large, *invalid])

    def inventory_line(self) -> str:
        record = io.StringIO()
        bucket = self.choice(["example-intake"] * 3 + ["s3://example-intake", "other"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(record, quoting=quoting, lineterminator="").writerow(
            [bucket, self.key().rstrip("\n")]
        )
        invalid_lines = [
            "",
            " ",
            "\r",
            "bucket,key",
            "\ufeffbucket,key\r",
            "b",
            "b,",
            ",k",
            "b,k,c",
            'b,"k',
            'b,k"',
            'b,""',
        ]
        return self.choice(
            [record.getvalue()] * 4
            + [record.getvalue() + "\r", self.choice(invalid_lines)]
        )

    def manifest_line(self) -> str:
        page = self.choice([1, 1, 2, 2, 3, 4, 0, -1, "1", 1.0, True, None, 10**20])
        key = self.choice([self.key()] * 9 + ["", 5])
        timestamp = self.choice(TIMES[:3] * 5 + TIMES)
        line = json.dumps(
            {"s3_key": key, "page": page, "ts": timestamp}, ensure_ascii=False
        )
        return self.choice(
            [line] * 9
            + [
                line + "\r",
                line[:-1] + ', "page": 2}',
                line + line,
                line[:20],
                "",
                " \t",
            ]
        )

    def queue_messages(self) -> list[tuple]:
        large_bodies = [
            json.dumps({"s3_keys": ["0"] * 10_001}),
            json.dumps({"key": "a.pdf", "note": "é" * 50_000}),
        ]
        bodies = (
            [self.work_body() for _ in range(260)] + MALFORMED_BODIES + large_bodies
        )
        deliveries = [
            (
                f"h{n}",
                self.choice(["m"] + [f"m{n % 110}"] * 3),
                body,
                self.attributes(),
                self.time(),
            )
            for n, body in enumerate(bodies)
        ]
        return self.with_copies(deliveries)

    def file_state(self) -> list[tuple]:
        field_choices = [
            STATUSES,
            [None, 0, 3],
            [None, 2],
            [None, -1, 0, 1, 1, 2, 3],
            ERRORS[:6],
            TIMES,
        ]
        keys = [*self.sample(KEYS, 42), *[f"z/bare{n}" for n in range(40, 90)]]
        return [("z/failed", "failed", 3, 1, None, "e", None)] + [
            (key, *map(self.choice, field_choices)) for key in keys
        ]

    def state_events(self) -> list[tuple]:
        kinds = [
            "start",
            "start",
            "start",
            "page",
            "page",
            "done",
            "fail",
            "fail",
            "ping",
            "START",
        ]
        field_choices = [kinds, [None, 1, 3], [None, 0, 5], ERRORS, [1, 1, 2, 3]]
        events = [
            (n, self.key(), *map(self.choice, field_choices))
            for n in self.sample(range(5_000), 900)
        ]
        # Documents with no page events, whose counters depend on the exact order of starts and outcomes.
        for n in range(330):
            events.append(
                (
                    5_000 + n,
                    f"z/bare{n % 60}",
                    self.choice(["start", "done", "fail"]),
                    None,
                    1,
                    "e",
                    1,
                )
            )
        return self.with_copies(
            [(*event, self.time(), self.time()) for event in events]
        )

    def chunk_pages(self) -> list[tuple]:
        page_numbers = [-1, 0, 0, 0, 1, 1, 2, 3, 65_535, 65_536, 65_537]
        locations = [
            (self.choice(CHUNKS[:18]), self.key(), self.choice(page_numbers))
            for _ in range(380)
        ]
        locations += [
            (chunk, f"z/link{n // 2 + page}", page)
            for n, chunk in enumerate(CHUNKS[18:32])
            for page in (0, 1)
        ]
        locations += [(chunk, "z/failed", 0) for chunk in CHUNKS[32:37]]
        locations += [
            (CHUNKS[37], "z/long", page)
            for page in [*range(65_533, 65_539), 65_540, 131_071, 131_072]
        ]
        return [
            (
                chunk,
                n,
                key,
                page,
                f"s3://example-intake/{key}",
                self.payload(),
                self.time(),
            )
            for n, (chunk, key, page) in enumerate(locations)
        ]

    def dead_letters(self) -> list[tuple]:
        messages = [
            (self.choice(["documents", "Documents"]), self.work_body())
            for _ in range(40)
        ]
        messages += [
            (
                "documents",
                json.dumps({"failed_keys": [self.key()] * (n % 3), "key": "x"}),
            )
            for n in range(20)
        ]
        messages += [("chunks", self.chunk_body()) for _ in range(50)]
        return self.with_copies(
            [(f"d{n}", *message, self.time()) for n, message in enumerate(messages)]
        )

    def chunk_files(self) -> list[tuple]:
        prefixes = [
            "page-chunks/",
            "page-chunks/deep/_",
            "Page-Chunks/",
            "page-chunks-old/",
            " page-chunks/",
        ]
        timestamps = [
            None,
            at(-86_400),
            at(-86_400.000001),
            at(-900_000),
            at(-900_000),
            at(5),
        ]
        orphan_keys = [
            f"{prefix}{name}"
            for prefix in prefixes
            for name in ["", "sub/", "A.parquet ", *range(8)]
        ]
        orphan_files = [
            (key, self.choice([None, 0, 7]), self.choice(timestamps))
            for key in orphan_keys
        ]
        return self.with_copies(
            orphan_files + [(chunk, 1, at(-900_000)) for chunk in CHUNKS]
        )

    def chunk_status_changes(self) -> list[tuple]:
        statuses = [*STATUSES, "processing", "processing", "failed", "enqueued"]
        enqueued_at = dt.datetime.fromtimestamp(1_741_000_000, dt.UTC)
        timestamps = [
            enqueued_at + dt.timedelta(microseconds=offset)
            for offset in (-1, 0, 0, 1, 10**9)
        ]
        field_choices = [CHUNKS, statuses, timestamps]
        return self.with_copies(
            [
                (n, *map(self.choice, field_choices), self.time())
                for n in self.sample(range(999), 150)
            ]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    gen = _TestDataGenerator(seed)
    choice = gen.choice
    texts = [None, "", "a", "📎" * 1_800, "é\n" * 901, "x" * 40_000]
    sources = [None, "", "s", "s", "S"]
    page_texts = [
        None,
        "",
        " ",
        "a\r\nb",
        "\f",
        "é",
        "e\u0301",
        "📎",
        "～",
        "long " * 500,
    ]
    listing_dates = [dt.date(2025, 3, day) for day in (17, 24, 31)]
    return {
        "queue_messages": gen.queue_messages(),
        "pdf_objects": [
            (key, gen.time(), gen.pdf()) for key in KEYS if gen.random() < 0.9
        ],
        "documents": [
            (n, choice(texts), "en", choice(sources), 1)
            for n in gen.sample(range(-5, 120), 60)
        ],
        "inventory_lines": [
            (f"{day}.csv", n, day, gen.inventory_line())
            for day in listing_dates
            for n in range(1, 150)
        ],
        "file_state": gen.file_state(),
        "state_events": gen.state_events(),
        "chunk_pages": gen.chunk_pages(),
        "chunk_registry": [
            (
                chunk,
                choice([*STATUSES, "done", "enqueued", "enqueued", "enqueued"]),
                choice([None, 1_741_000_000]),
            )
            for chunk in gen.sample(CHUNKS, 33)
        ],
        "chunk_messages": gen.with_copies(
            [(f"c{n}", gen.chunk_body(), gen.time()) for n in range(45)]
        ),
        "dead_letters": gen.dead_letters(),
        "manifest_lines": [
            (f"{n % 2}.jsonl", n // 2 + 1, gen.manifest_line()) for n in range(400)
        ],
        "page_texts": gen.with_copies(
            [
                (
                    gen.key(),
                    choice([None, -1, 0, 0, 1, 1, 2, 7]),
                    choice(page_texts),
                    gen.time(),
                )
                for _ in range(500)
            ]
        ),
        "chunk_files": gen.chunk_files(),
        "chunk_status_changes": gen.chunk_status_changes(),
    }
