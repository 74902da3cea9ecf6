"""A small dataset in which nearly every row is an edge case. All data, including corrupted text, is synthetic.

Values are sampled from small pools so that ties, duplicates and nulls occur in every combination. A single
hot key accounts for a third of the rows.
"""

import json
import random
from pathlib import Path

from tests.builders import at, change, envelope, write_dataset

TIMESTAMP_STRINGS = [
    "2024-01-01",
    "2024-01-01 00:30:00",
    "2024-01-01T01:00:00.000001Z",
    "2024-01-01T03:00:00+02:00",
    "2023-12-31T23:59:59.5-00:30",
    "1970-01-01 00:00:00",
    "2024-02-30",
    "01/02/2024",
    "2024",
    "",
    1704067200,
    None,
]
NAMES = [
    "Kite",
    "kite",
    " Kite",
    "",
    'a"b\\c',
    "tab\tline\nend\r",
    "風箏 🪁",
    "￿",
    None,
]
STATUSES = [
    "PENDING",
    "PENDING",
    "PAID",
    "PAID",
    "paid",
    "CANCELLED",
    "RETURNED",
    "DELIVERED",
    "",
    None,
]
PRICES = [2.5, 2.5, 2.5, 3.0, 0.1, 0.2, 250.0, 0.0, -3.0, None]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "{",
    "[]",
    "7",
    '"text"',
    "null",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
]
JSON_VALUES = {
    "order_id": [1, 2, 3, 3_000_000_000, "7", 2.0, 1.5, True, None],
    "user_id": [1000, 1000, 1, 2, 2.0, "1", [1], None],
    "amount": [9.5, 10, 0, -1.25, "9.50", False, None],
    "status": [*STATUSES, 3, 2.0, True],
    "created_at": TIMESTAMP_STRINGS,
    "updated_at": TIMESTAMP_STRINGS,
    "currency": ["EUR", 978, None],
    "shipping": [{"town": "Ys", "label": {"tags": [[1], {"x": None}]}}, {}, []],
}
ITEM_VALUES = {
    "product_id": [1, 2, 3, "1", None],
    "product_name": [*NAMES, 5],
    "quantity": [1, 2, 0, -1, 1.5, "2", None],
    "price": [*PRICES, 4, "4.50"],
    "discount": [0.1, 0, "10%"],
}
LOG_LINES = [
    "ERROR 12 of 345",
    "error 6 of 7",
    "Failed\r",
    "successful\r jar started",
    "broKer",
    "DEBUG start",
    "",
]
SERVICES = [
    "mongo-1",
    "Mongo-2",
    "kafka-cdc",
    "spark/1",
    "bigquery",
    "web",
    "web-2",
    "quiet",
    "",
    None,
]


class EdgeCaseGenerator(random.Random):
    """Random generator for edge-case orders, messages and rows."""

    def key(self, cardinality: int = 25) -> str:
        return "hot" if self.random() < 1 / 3 else f"doc-{self.randrange(cardinality)}"

    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def some_of(self, pools: dict[str, list], probability: float = 0.85) -> dict:
        return {
            name: self.choice(pool)
            for name, pool in pools.items()
            if self.random() < probability
        }

    def json_item(self):
        return (
            self.some_of(ITEM_VALUES)
            if self.random() < 0.85
            else self.choice([None, 5, [], '{"quantity": 1}'])
        )

    def json_items(self):
        items = [self.json_item() for _ in range(self.randrange(4))]
        return (
            items
            if self.random() < 0.85
            else self.choice([None, {"quantity": 1}, "[]", 3])
        )

    def json_order(self) -> dict:
        return self.some_of(JSON_VALUES) | (
            {"items": self.json_items()} if self.random() < 0.95 else {}
        )

    def json_update(self) -> tuple[dict, list]:
        position = self.randrange(5)
        field = self.choice(list(ITEM_VALUES))
        item_paths = {
            "items": [self.json_items()],
            f"items.{position}": [self.json_item()],
            f"items.{self.randrange(5)}": [self.json_item()],
            f"items.{position}.{field}": ITEM_VALUES[field],
            f"items.{self.randrange(3)}.quantity": ITEM_VALUES["quantity"],
            "status.code": [1],
            "items.0.quantity.unit": ["kg"],
        }
        paths = [*JSON_VALUES, *item_paths, None]
        return self.some_of(JSON_VALUES | item_paths, 0.25), [
            path for path in paths if self.random() < 0.06
        ]

    def damaged(self, text: str) -> str | None:
        """Return `text` unchanged 90% of the time, otherwise a malformed, wrapped or padded payload, or None."""
        if self.random() < 0.9:
            return text
        return self.choice(
            [
                *MALFORMED_JSON,
                text[:-1],
                f"{text} x",
                f"{text},{text}",
                f"[{text}]",
                f" {text}\r\n",
            ]
        )

    def payload(self) -> str | None:
        operation = self.choice(
            ["insert"] * 6 + ["update"] * 10 + ["delete"] * 2 + ["INSERT", None]
        )
        updated, removed = self.json_update()
        fields = (
            {"updated_fields": updated, "removed_fields": removed}
            if self.maybe(operation == "update")
            else {}
        )
        key = self.key()
        if self.maybe(operation == "insert", 0.95):
            fields["data"] = (
                self.json_order() | {"_id": key}
                if self.random() < 0.9
                else self.choice([{}, None, 7])
            )
        seconds = self.choice(
            [0, 0, 1, 10, 10.000001, 86_399, 86_400, 86_401, 400_000]
        ) + self.choice([0, 0, 86_400])
        text = envelope(operation, self.maybe(key, 0.97), seconds, **fields)
        return self.damaged(
            text
            if self.random() < 0.97
            else text.replace('"timestamp": "', '"timestamp": "at ')
        )

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def topic_messages(self, count: int = 400) -> list[dict]:
        payloads = self.with_repeats([self.payload() for _ in range(count)])
        return [
            {
                "msg_offset": 2**33 + 3 * n,
                "published_at": at(seconds=86_000 + 3 * n),
                "payload": payload,
            }
            for n, payload in enumerate(payloads)
        ]

    def change_record(self, seq: int) -> dict:
        extended_json_values = {
            "_id": [
                {"$oid": "0123456789abcdef01234567"},
                {"$oid": 5},
                {"$oid": "a", "more": 1},
            ],
            "created_at": [
                {"$date": text} for text in TIMESTAMP_STRINGS if isinstance(text, str)
            ],
            "updated_at": [{"$date": "2024-01-22T09:05:00Z"}],
            "note": [
                '{"$date": "2024-01-01"}',
                [[{"$date": "2024-01-01"}], {"at": {"$date": "soon"}}],
            ],
        }
        updated, removed = self.json_update()
        return change(
            seq,
            self.choice(
                ["insert"] * 3 + ["update"] * 5 + ["delete", "replace", "drop"]
            ),
            self.maybe(self.key()),
            self.damaged(
                json.dumps(self.json_order() | self.some_of(extended_json_values, 0.5))
            ),
            self.damaged(json.dumps(updated | self.some_of(extended_json_values, 0.3))),
            self.maybe(removed),
            ns=self.maybe(
                {"db": "etl_db", "coll": self.choice(["orders"] * 9 + ["Orders"])}, 0.95
            ),
        )

    def foreign_record(self, record_id: int) -> dict:
        before = self.json_order() | self.some_of({"id": [7, "ord-7", None]}, 0.95)
        after = {
            name: value
            for name, value in (before | self.some_of(JSON_VALUES, 0.3)).items()
            if self.maybe(True)
        }
        payloads_by_format = {
            "row_image": self.some_of(
                {
                    "ts_ms": [1704067200123, "1"],
                    "source": [{"db": "d", "table": "t"}, None],
                }
            )
            | {
                "op": self.choice("cruuudt"),
                "before": self.maybe(before),
                "after": self.maybe(after),
            },
            "binlog": self.some_of(
                {
                    "ts": [1704067200],
                    "database": ["d"],
                    "old": [self.some_of(JSON_VALUES, 0.3)],
                }
            )
            | {
                "type": self.choice(["insert", "update", "delete", "alter"]),
                "table": "t",
                "data": self.maybe(after),
            },
        }
        source_format = self.choice(list(payloads_by_format))
        payload = self.damaged(json.dumps(payloads_by_format[source_format]))
        return {
            "record_id": record_id,
            "source_format": self.maybe(source_format) or "csv",
            "payload": payload,
        }

    def order_file(self, file_index: int) -> dict:
        order = self.json_order() | self.some_of(
            {"_id": [self.key(80), "shared", 12, "12", None]}, 0.4
        )
        text = self.damaged(
            json.dumps(self.maybe(order, 0.97) or {}, indent=1, ensure_ascii=False)
        )
        return {
            "file_path": f"/inbox/{file_index}.json",
            "modified_at": at(),
            "file_text": text or "",
        }

    def time(self):
        days = self.choice(
            [
                -19_723,
                -400,
                -200,
                -100,
                -93,
                -92,
                -91,
                -40,
                -29,
                -28,
                -27,
                -20,
                -1,
                0,
                31,
                2000,
            ]
        )
        return self.maybe(at(days=days, microseconds=self.choice([0, 0, -1, 1])))

    def typed_item(self) -> dict:
        pools = {
            "product_id": [1, 1, *range(12)],
            "product_name": NAMES,
            "quantity": [1, 2, 0, -1],
            "price": PRICES,
        }
        return self.some_of(pools, 0.92)

    def typed_order(self) -> dict:
        pools = {
            "order_id": [5] * 10 + [*range(50)],
            "user_id": [1000] * 10 + [*range(20)],
            "amount": PRICES,
        }
        return self.some_of(pools | {"status": STATUSES}, 0.92) | {
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def stored_order(self, key: str) -> dict:
        items = [self.maybe(self.typed_item()) for _ in range(self.randrange(3))]
        return self.typed_order() | {
            "mongodb_id": key,
            "order_items": self.maybe(items),
        }

    def landed_fact(self, files: list[str]) -> dict:
        line_item = (
            self.typed_order() | self.typed_item() | {"line_total": self.choice(PRICES)}
        )
        processed_at = at(hours=self.choice([0, 0, 0, 1, 2, 30, self.randrange(100)]))
        return line_item | {
            "mongodb_id": self.maybe(self.key(150)),
            "processed_at": processed_at,
            "file_path": self.choice(files),
        }

    def tables(self) -> dict[str, list[dict]]:
        names = [f"part-{n}.parquet" for n in range(12)] + [
            "_a.parquet",
            ".a.parquet",
            "a.PARQUET",
            "sub/a.parquet",
        ]
        listed_files = [f"/output/orders/{name}" for name in names] + [
            "/output/orders2/a.parquet"
        ]
        files = [
            *listed_files,
            *[listed_files[0]] * 8,
            "/output/orders/unlisted.parquet",
        ]
        orders = [
            self.stored_order(key)
            for key in ["hot", *[f"doc-{n}" for n in range(0, 200, 2)]]
        ]
        return {
            "order_files": [self.order_file(file_index) for file_index in range(150)],
            "order_store": orders
            + [
                order | {"mongodb_id": f"copy-{n}"}
                for n, order in enumerate(orders[:40])
            ],
            "change_feed": self.with_repeats(
                [self.change_record(seq) for seq in range(250)]
            ),
            "topic_messages": self.topic_messages(),
            "foreign_changes": [
                self.foreign_record(record_id) for record_id in range(150)
            ],
            "landing_files": [
                {
                    "file_path": path,
                    "size_bytes": 9,
                    "modified_at": at(),
                    "end_marker": self.maybe("PAR1", 0.75),
                }
                for path in [*listed_files, "/output/orders/no-rows.parquet"]
            ],
            "landed_facts": self.with_repeats(
                [self.landed_fact(files) for _ in range(400)]
            ),
            "load_attempts": [
                {
                    "attempt_id": 7 * n,
                    "file_path": self.choice(files),
                    "attempted_at": at(hours=self.randrange(50)),
                }
                | {"outcome": self.choice(["loaded", "upload_failed", "load_failed"])}
                for n in range(40)
            ],
            "service_logs": [
                {
                    "service": self.choice(SERVICES[:7]),
                    "line_no": n,
                    "line": self.choice(LOG_LINES),
                }
                | {"logged_at": at(minutes=self.choice([0, 4.99, 5, 10, 14]))}
                for n in range(300)
            ],
            "service_lists": [
                {"service": service, "listed_as": listed_as}
                for service in SERVICES * 2
                for listed_as in ("configured", "running")
                if self.random() < 0.6
            ],
        }


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    return write_dataset(folder, **EdgeCaseGenerator(seed).tables())
