"""Generate an edge-case copy of the sample tables that still satisfies their data contracts.

All added rows, including the malformed JSON, log lines and chat texts, are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskmill.sources.tables import SCHEMAS

NULLABLE_COLUMNS = {
    "principals": "tenant_id principal_type status fullname mobile parent_id created_at",
    "chats": "tenant_id target_type pinned notify blocked created_time update_time",
    "messages": "uuid tenant_id content_type content",
    "queue_records": "tag msg_key exchange_name routing_key body",
    "articles": "title content lang tags label view_count published_at",
    "ratings": "rating",
    "labelled_points": "features country hour_of_day clicked segment amount",
    "activities": "activity_name assignee_id end_time",
    "workflow_changes": "task_id user_id group_id var_name var_type var_value",
    "orders": "o_orderstatus o_orderdate",
}
SKEWED_COLUMNS = {
    "messages": "uuid source_id",
    "queue_records": "msg_key",
    "access_log": "line received_at",
    "articles": "content",
    "ratings": "user_id item_id",
    "labelled_points": "features amount",
    "activities": "instance_id start_time",
    "workflow_changes": "instance_id",
    "orders": "o_orderdate",
}
TABLES_ALLOWING_DUPLICATES = ("queue_records", "ratings", "workflow_changes")

# Deliberately malformed message bodies and lines (synthetic test data).
MALFORMED_JSON = [
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
    '[{"a":1}]',
    "{'a':1}",
    '"text"',
    "7",
    " ",
    "{}",
    '{"a":{"b":1}',
]
LOG_LINE_PREFIX = '10.0.0.1 - "A B'
FILE_LINES = {
    "people_text": [
        ",15",
        "a,+14,x",
        " b , 19 ",
        "c,13.0",
        "d,99999999999",
        '"e,f",15',
        "g,\t15",
        "15",
    ],
    "people_json": [
        *MALFORMED_JSON,
        '{"name":"","age":13,"address":"none"}',
        '{"name":"x","age":14.5,"extra":[1]}',
    ],
    "recipients": [
        " 1 , 2 ,3",
        "1;2",
        "-1,+2",
        "1,9223372036854775808",
        "1.0,2",
        "1,2",
        "1,2",
    ],
    "dense": [
        "1e400",
        "NaN",
        "1d 2",
        ".5  5.",
        " -1 , 1e-3 ",
        ",1",
        "1,2,3",
        "0x10",
        "1\t2",
        "   ",
    ],
    "sparse": [
        "1 2:1 2:1",
        "1 0:1",
        "1 3:1 2:1",
        " 1  2:0 ",
        "x 1:1",
        "1 2:3:4",
        "1 2:",
        "1 2147483648:1",
        "  # c",
    ],
    "arff": [
        *(
            "@attribute early string",
            "@Attribute size\tReal",
            "@attribute kind { a , b }",
            "1,2,a",
            " @Data ",
        ),
        *(
            "x,1,a",
            ",?,?",
            "x,1,A",
            "x,Infinity,a",
            "@attribute late numeric",
            "@data",
            "%,1,a",
            "x\t2 , b",
            "x,1,a,",
        ),
    ],
    "dict_zh": ["北京", " 北京大学 ", "大学生", "生", "𠀀𠀁", "ab", ""],
    "dict_stop": ["的", "the "],
    "dict_fr": [" ÉTÉ "],
}
BODIES = {
    "lines": ["", "   ", " a  b  ", "hello hello x", "a\tb", "😀 é"],
    "logs": ['{"group":"a b-c_d","version":"","host":null,"message":"a/b \\t\\r\\nc"}'],
    "push": [
        '{"channel":"app","type":"T","targets":["😀","￮",null,"","b","b"]}',
        '{"channel":"App","type":"T"}',
    ],
    "dispatch": [
        '{"a":{"method":"get","path":""},"b":7,"a":{"method":"put","path":"x","body":5},"c":null}'
    ],
    "forms": [
        '{"type":200,"formId":"f","op":1,"dataIds":["x"]}',
        '{"type":103,"dataIds":["b",null,"b"],"op":3000000000}',
    ],
    "messages/add": [
        '{"content":"text"}',
        '{"content":[]}',
        '{"content":{}}',
        '{"content":{"sourceId":"1x"}}',
    ],
}
TEXTS = [
    "",
    "\n",
    " \n  a  b \n",
    "Search the index. SEARCH\nindex; search query search query",
    "it's a.java 3.5 a..b x_y Été l'été'",
    "北京大学生的大学生 the 𠀀𠀁𠀂 北",
    "budget invoice expense budget invoice (a,1)",
    "line\r\nbreak\x0bhere\x85and there",
]
VECTORS = [
    [],
    [None] * 12,
    [math.nan] * 12,
    [math.inf],
    [-0.0] * 12,
    [0.0] * 12,
    [0.5] * 13,
    [-0.5],
    [0.5],
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write an edge-case copy of every table to ``output_dir`` and return its path."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Redelivered rows must stay exact duplicates, so deduplicate before mutating and add duplicates at the end.
        rows, rng = list(
            {repr(row): row for row in table.to_pylist()}.values()
        ), random.Random(name)
        for column in SKEWED_COLUMNS.get(name, "").split():
            hot_value = next(row[column] for row in rows if row[column])
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for column in NULLABLE_COLUMNS.get(name, "").split():
            for row in rng.sample(rows, len(rows) // 25):
                row[column] = None
        first_column = table.column_names[0]
        for index, overrides in enumerate(_edge_case_values(name), start=1):
            id_override = (
                {first_column: 2**62 + index} if name != "queue_bindings" else {}
            )
            rows.append(rows[0] | id_override | overrides)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _edge_case_values(table_name: str) -> list[dict]:
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999500)
    chat_texts = [json.dumps({"text": text}) for text in (*TEXTS, "😀" * 30, "😀" * 31)]
    log_fragment = '[01/Mar/2024:00:30:00 +0530] "GET /search?q=the+Search+search&x " HTTP/1.1" 200'
    return {
        "data_files": [
            {
                "kind": kind,
                "file_path": f"odd folder/{kind}=é%41",
                "line_no": 2 * index + 1,
                "line": line,
            }
            for kind, lines in FILE_LINES.items()
            for index, line in enumerate(lines)
        ],
        "queue_records": [
            *(
                {"topic": topic, "body": body}
                for topic, bodies in BODIES.items()
                for body in (*bodies, *MALFORMED_JSON)
            ),
            *(
                {"exchange_name": "odd", "routing_key": key}
                for key in (None, "", ".", "a", "a.", "a..b", "a+", "*")
            ),
            *({"topic": topic, "msg_key": "k"} for topic in ("", "007", "é/=%41 ")),
        ],
        "queue_bindings": [
            {
                "exchange_name": "odd",
                "exchange_type": kind,
                "queue_name": f"{kind} {key}",
                "binding_key": key,
            }
            for kind in ("topic", "direct", "headers")
            for key in (
                "",
                "*",
                "#",
                "*.*",
                "#.#",
                "a.#",
                "#.b",
                "a.*.b",
                "a+",
                "a*",
                ".",
                "\\E",
            )
        ],
        "messages": [
            *(
                {"content_type": 0, "content": content}
                for content in (*chat_texts, *MALFORMED_JSON)
            ),
            *(
                {"content_type": 4, "content": content}
                for content in (" { } ", '{"a":"}"}\n', *MALFORMED_JSON)
            ),
            {"content_type": 4, "content": '{"a":"$1\\\\"}', "created_at": pre_epoch},
            {"source_id": 0, "target_id": 0, "target_type": 2},
        ],
        "access_log": [
            {"line": ""},
            {"line": LOG_LINE_PREFIX},
            {
                "line": f'1.1 - "X" {log_fragment} 1-2 "-" "officeapp;1;IPAD;2;5TT;+7;;" more'
            },
            {
                "line": f'1.1 - "X" {log_fragment} 99999999999999999999 "-" "officeapp;1;ipad;2;5tt;007"'
            },
            {"line": f'1.1 - - {log_fragment} -5 "\r" "officeapp;1;ios;2;;;"'},
        ],
        "articles": [
            {
                "title": text,
                "content": text,
                "lang": "fr",
                "tags": ["search", None, "search"],
            }
            for text in TEXTS
        ],
        "labelled_points": [
            *({"features": vector, "clicked": 1, "segment": 2} for vector in VECTORS),
            *(
                {"country": country, "clicked": 7, "hour_of_day": 1, "amount": math.nan}
                for country in ("😀", "￮")
            ),
        ],
        "ratings": [{"rating": rating} for rating in (math.nan, math.inf)],
        "activities": [
            {
                "start_time": pre_epoch,
                "definition_key": "expense2",
                "definition_version": -1,
            }
        ],
        "workflow_changes": [
            {
                "instance_id": -index,
                "change_type": "set_variable",
                "var_name": "money",
                "var_value": value,
            }
            for index, value in enumerate(
                (" 500 ", "1e3", "1000.01", "1,200", "NaN", "5d", "")
            )
        ],
        "principals": [
            {"principal_type": 11, "fullname": name}
            for name in (" " * 21, "😀" * 20, "")
        ],
    }.get(table_name, [])
