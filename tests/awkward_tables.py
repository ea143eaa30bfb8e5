"""Small synthetic versions of every table, covering ties, nulls, skewed keys and malformed text."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    MONDAY_EPOCH_MS,
    make_arrow_table,
    instant,
)
from tillstream.schemas import QUESTIONS, UPLOAD_COLUMNS

MALFORMED_JSON = [
    "",
    " ",
    "null",
    '"text"',
    "17",
    "{}",
    "[]",
    "oops",
    '{"InvoiceNumber":"cut',
    "{} x",
]
FILE_NAMES = ["hot.json", "hot.json", "a b+c%41.json", "ü/=:.json", "_007", "late.json"]


class EdgeCaseTables:
    """Generate tables from small value pools so keys repeat and timestamps hit exact boundaries."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, data_dir: Path, files: int = 3) -> None:
        """Write each table as multiple Parquet files, with its rows in random order."""
        tables = {
            "invoices": self.invoices(),
            "invoice_file_lines": [self.file_line(number) for number in range(1, 150)],
            "invoice_documents": [self.document(number) for number in range(60)],
            "item_catalog": [
                self.listing(code) for code in ("007", "7", "é", "b", "unsold")
            ],
            "topic_records": self.topic_records(),
            "offset_commits": [self.commit(number) for number in range(70)],
            "producer_lines": [self.producer_line(number) for number in range(50)],
            "text_lines": [self.text_line(number) for number in range(200)],
            "pair_lines": [self.pair_line() for _ in range(200)],
            "survey_csv_lines": self.csv_lines(),
            "survey_responses": [self.response(number) for number in range(80)] * 2,
        }
        tables |= {
            "outlet_invoices": tables["invoices"],
            "forum_lines": tables["text_lines"],
        }
        for name, rows in tables.items():
            self.random.shuffle(rows)
            path = data_dir / f"{name}.parquet"
            path.mkdir()
            for part in range(files):
                pq.write_table(
                    make_arrow_table(name, rows[part::files]), path / f"{part}.parquet"
                )

    def pick(self, *values):
        return self.random.choice(values)

    def millis(self) -> int:
        day_ms = MONDAY_EPOCH_MS + DAY_MS * self.pick(
            0, 0, 0, 1, 2, 4, 7, 8, 26, 42, 54
        )
        return (
            day_ms
            + MINUTE_MS * self.pick(0, 0, 10, 15, 20, 30, 45, 360)
            + self.pick(0, 0, 1, -1)
        )

    def timestamp(self):
        return instant(self.millis(), self.pick(0, 0, 0, 1, -1))

    def stored_item(self) -> dict | None:
        price = self.pick(2.5, 2.5, 10.0, 0.1, 0.0)
        quantity = self.pick(1, 1, 2, 7, -1)
        item = {
            "item_code": self.pick(
                "007", "007", "7", "é", "b", "B", "", "😀", "￮", None
            ),
            "item_price": self.pick(*[price] * 9, None),
            "item_qty": self.pick(*[quantity] * 9, None),
            "total_value": self.pick(*[price * quantity] * 9, 1.0, None),
        }
        return self.pick(*[item] * 12, None)

    def stored_invoice(self, number: int) -> dict:
        items = [self.stored_item() for _ in range(self.pick(0, 1, 2, 3, 6))]
        address = {
            "city": self.pick("Oro", " oro", None),
            "state_name": self.pick("North", None),
            "pin_code": self.pick("01", "1", None),
            "contact_number": self.pick("", None, "C1", str(self.random.randrange(60))),
        }
        total = sum(item["total_value"] or 0 for item in items if item)
        return {
            "invoice_number": self.pick(
                "hot", "hot", f"N{number % 90}", *[f"N{number}"] * 3, None
            ),
            "created_time": self.pick(
                *[self.millis()] * 12, 0, -1, 1000 * MONDAY_EPOCH_MS, None
            ),
            "store_id": self.pick("S1", "S1", "S1", "s1", "", None),
            "pos_id": self.pick("T1", "T1", "T2", None),
            "cashier_id": self.pick("K1", "K2", None),
            "customer_card_no": self.pick(
                "house", f"C{number % 7}", f"C{number % 40}", "", None
            ),
            "total_amount": self.pick(
                *[float(total)] * 6, 0.125, -0.125, 1.005, 9e5, -0.0, None
            ),
            "number_of_items": self.pick(*[len(items)] * 5, 1, None),
            "payment_method": self.pick(
                "CASH", " card ", "Wallet", "\tCASH", "caſh", "", None
            ),
            **{
                tax: self.pick(0.005, -0.015, 2.675, 1.0, None)
                for tax in ("cgst", "sgst", "cess")
            },
            "delivery_address": self.pick(address, address, {}, None),
            "invoice_line_items": self.pick(*[items] * 9, None),
        }

    def invoices(self) -> list[dict]:
        originals = [self.stored_invoice(number) for number in range(400)]
        overrides = [
            {},
            {},
            {"total_amount": 0.0},
            {"invoice_line_items": []},
            {"created_time": 5},
        ]
        duplicates = [self.pick(*originals) | self.pick(*overrides) for _ in range(120)]
        rows = self.random.sample(originals + duplicates, 520)
        delays = (0, HOUR_MS, DAY_MS, DAY_MS + 1, -DAY_MS, -DAY_MS - 1, 30 * DAY_MS)
        return [
            row
            | {
                "arrival_id": 3 * number,
                "landed_at": instant(
                    self.true_time(row["created_time"]) + self.pick(*delays)
                ),
            }
            for number, row in enumerate(rows)
        ]

    def true_time(self, event_ms: int | None) -> int:
        return (
            event_ms
            if event_ms and abs(event_ms - MONDAY_EPOCH_MS) < 99 * DAY_MS
            else MONDAY_EPOCH_MS
        )

    def json_invoice(self) -> dict:
        def make_item() -> dict | None:
            fields = {
                "ItemCode": self.pick("007", 7, "é\n", None),
                "ItemPrice": self.pick(2, 2.5, "2.5"),
                "ItemQty": self.pick(1, 2, -1, 1.5, "two", 2**40),
                "TotalValue": self.pick(5, 0.1, None),
            }
            return self.pick(*[fields] * 6, {}, None, 5, "{}")

        fields = {
            "InvoiceNumber": self.pick(
                "hot", *[f"N{self.random.randrange(50)}"] * 3, 12, None
            ),
            "CreatedTime": self.pick(self.millis(), "soon", 1.5),
            "StoreID": self.pick("S1", 'q"\\', "true", True, {"id": 1}),
            "posid": "wrong case",
            "CustomerCardNo": self.pick(
                "house", "C1", f"C{self.random.randrange(30)}", None
            ),
            "TotalAmount": self.pick(10, 10.004, 10.006, -3.3, "NaN", [1], None),
            "DeliveryAddress": self.pick(
                {"City": "Oro", "PinCode": 501}, {}, "none", None
            ),
            "InvoiceLineItems": self.pick(
                *[[make_item(), make_item()]] * 4, [make_item()], [], {}, None
            ),
            "Extra": self.pick([[1, 2**63]], [[{"deep": {"er": [True]}}]], [], None),
        }
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }

    def json_text(self, **json_kwargs) -> str:
        value = self.pick(
            *[self.json_invoice()] * 6, [self.json_invoice(), self.json_invoice()]
        )
        text = json.dumps(value, ensure_ascii=self.pick(True, False), **json_kwargs)
        mixed_array = json.dumps([self.pick(1, None, text, "{x"), self.json_invoice()])
        return self.pick(
            *[text] * 9, f" {text} ", text[:-1], mixed_array, self.pick(*MALFORMED_JSON)
        )

    def file_line(self, number: int) -> dict:
        name = self.pick(*FILE_NAMES)
        landed_at = (
            instant(MONDAY_EPOCH_MS + 42 * DAY_MS)
            if name == "late.json"
            else self.timestamp()
        )
        text = self.json_text()
        return {
            "file_name": name,
            "line_no": number,
            "landed_at": landed_at,
            "line_text": text,
        }

    def document(self, number: int) -> dict:
        text = self.json_text(indent=1).replace("\n", self.pick("\n", "\r\n"))
        return {"file_name": f"{number}.json", "file_text": text}

    def listing(self, item_code: str) -> dict:
        price = self.pick(2.5, 2.5, 10.0, None)
        return {
            "item_code": item_code,
            "category": self.pick("food", None),
            "list_price": price,
        }

    def topic_records(self) -> list[dict]:
        partitions = [
            ("invoices", 0, 0, 130),
            ("invoices", 1, 2**32 - 20, 40),
            ("invoices", 2, 62, 1),
        ]
        partitions += [
            ("bankbranch", 0, 2**18 - 50, 140),
            ("bankbranch", 3, 5, 9),
            ("news", 0, 3, 20),
        ]
        rows = []
        for topic, partition, offset, num_records in partitions:
            for _ in range(num_records):
                edge_case_value = self.pick(
                    None, b"", b'{"InvoiceNumber":"\xff"}', b"two\nlines"
                )
                value = (
                    self.json_text().encode() if topic == "invoices" else "é:1".encode()
                )
                rows.append(
                    {
                        "msg_key": self.pick(
                            b"hot", b"hot", b"", b"\xff", b"%d" % offset, None
                        ),
                        "msg_value": self.pick(*[value] * 6, edge_case_value),
                        "topic": topic,
                        "partition_id": partition,
                        "msg_offset": offset,
                        "msg_time": self.timestamp(),
                        "time_type": 0,
                    }
                )
                offset += self.pick(*[1] * 12, 2, 2, 63, 64)
        return rows

    def commit(self, number: int) -> dict:
        return {
            "commit_id": number * 2**17,
            "group_name": self.pick("app", "app", "App", "", f"rare{number % 4}"),
            "topic": self.pick("invoices", "invoices", "bankbranch", "gone"),
            "partition_id": self.pick(0, 0, 0, 1, 9),
            "next_offset": self.pick(0, 1, 40, 41, 2**18, 2**32, 2**40),
            "committed_at": self.timestamp(),
        }

    def producer_line(self, number: int) -> dict:
        text = self.pick("k:v", "é😀:a:b", ":v", "k:", ":", " k : v ", "bare", "")
        return {
            "line_id": number,
            "topic": self.pick("bankbranch", "007"),
            "line_text": text,
        }

    def text_line(self, number: int) -> dict:
        vocabulary = ["a", "a", "a", "A", "", "é", "é", "x\ty", " ", *"bcdefghijklm"]
        return {
            "line_id": number,
            "channel_name": self.pick("main", "", None),
            "written_at": self.pick(*[self.timestamp()] * 9, None),
            "line_text": " ".join(
                self.random.choices(vocabulary, k=self.pick(0, 1, 4, 30))
            ),
        }

    def pair_line(self) -> dict:
        name = self.pick("Ana", "Ana", "ana", "", "D'Or", 'a"b', "'\"", "é\\", "a\tb")
        numbers = [
            "7",
            "+07",
            "-0",
            "1.0",
            "1e3",
            "٣",
            "7\t",
            "7\x85",
            "",
            "-",
            "7 more",
            " 7",
        ]
        numbers += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "5"]
        return {"line_text": self.pick(*[f"{name} {self.pick(*numbers)}"] * 8, name)}

    def csv_lines(self) -> list[dict]:
        header = ",".join(f'"{name}"' for name in UPLOAD_COLUMNS)
        ages_by_file = {
            "mixed.csv": [
                "39",
                "40",
                " 28 ",
                '"31"',
                "39.5",
                "-7",
                "NA",
                "",
                "3d",
                "-Infinity",
            ],
            "ints.csv": ["25", "+025"],
            "longs.csv": ["25", "70000000000"],
            "doubles.csv": ["25", ".5", "2e1"],
        }
        rows = [{"file_name": "only-header.csv", "line_no": 1, "line_text": header}]
        for name, ages in ages_by_file.items():
            lines = [
                header,
                *(self.csv_line(ages, name == "mixed.csv") for _ in range(60)),
            ]
            lines += [header, "", "   "] if name == "mixed.csv" else []
            rows += [
                {"file_name": name, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(lines, start=1)
            ]
        return rows

    def csv_line(self, ages: list[str], include_invalid_timestamps: bool) -> str:
        timestamps = ["2025-03-09 02:30:00", '"2025-01-06 00:00:00"']
        timestamps += (
            ["2025-02-30 00:00:00", "2025-01-06", "#", ""]
            if include_invalid_timestamps
            else []
        )
        texts = [
            '"Oro"',
            "Oro",
            '" Oro"',
            '"Oro, Isle of"',
            '"a ""b"", c"',
            '""""',
            '"\\"',
            "#",
        ]
        texts += ['""', "", "NA", '5" nail']
        fields = [
            self.pick(*timestamps),
            self.pick(*ages),
            *(self.pick(*texts) for _ in range(26)),
        ]
        line = ",".join(fields[: self.pick(*[27] * 6, 28, 26, 4, 2)])
        return self.pick(*[line] * 15, ",".join([*fields[:26], '"never closed']))

    def response(self, number: int) -> dict:
        return {
            "response_id": number,
            "submitted_at": self.pick(
                self.timestamp(), instant(MONDAY_EPOCH_MS + 70 * DAY_MS), None
            ),
            "age": self.pick(39, 40, -1, 2**31 - 1, None),
            "country": self.pick("Oro", "Oro", " oro", "NA", None),
            **{
                question: self.pick("Yes", "No", "yes", "", "NA", None)
                for question in QUESTIONS
            },
            "benefits": "Yes",
            "anonymity": self.pick("NA", None),
        }
