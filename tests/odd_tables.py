"""Edge-case data for small input tables. All values, including the malformed strings, are synthetic.

IDs are sparse and block numbers cross partition boundaries to exercise the jobs' hot-key splitting.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
from tests.support import block_hash

EDGE_CASE_QUANTITIES = [
    *(
        "",
        "0x",
        "12",
        "-0x1",
        " 0x1",
        "0x1 ",
        "0x1\n",
        "0xg",
        "0x٣",
        "0x1" + "0" * 64,
        "0x" + "0" * 65,
    ),
    *(
        "0X1F",
        "0x" + "0" * 63 + "2",
        "0x0",
        "0x7fffffff",
        "0x80000000",
        hex(2**63 - 1),
        hex(2**63),
        hex(2**64),
    ),
    *(hex(10**18), hex(10**36 - 1), hex(2**256 - 1)),
]

EDGE_CASE_REPLIES = [
    *(
        None,
        "",
        " ",
        "<html>busy</html>",
        "null",
        "7",
        '"[]"',
        "[]",
        " [\n] ",
        "[null]",
        "[[]]",
        "[{}]",
    ),
    *(
        '{"error":{"code":-32600}}',
        '[{"result":[]}] x',
        '[{"result":[]}]]',
        '[{"result":[]}],1',
        '[{"result":[]}',
    ),
    *(
        '[{"result":[]},]',
        "[{'result':[]}]",
        '[{"result":"[]"}]',
        '[{"result":"{}"}]',
        '[{"result":0}]',
    ),
    *(
        '[{"result":false}]',
        '[{"Result":[]}]',
        '[{"result":null,"result":{}}]',
        '[{"error":null,"result":{}}]',
    ),
    *(
        '[{"error":"no"}]',
        '[{"error":{},"result":{}}]',
        '[{"error":{"code":"-32000"}}]',
        '[{"error":false}]',
    ),
    *(
        '[{"error":{"code":-32601}}]',
        '[{"error":{"code":-32602}}]',
        '[{"error":{"code":-32000}},1]',
    ),
    *(
        '[{"result":null},{"error":{"code":-32000}}]',
        '[{"result":[1,null,{}]},{"result":{"transactions":["0x1"]}}]',
    ),
]

JOB_STARTS = {
    1: (1, 99_990),
    2: (1, 100_020),
    3: (56, 0),
    4: (2**40, 4_090),
    5: (1, 5 * 10**12),
    6: (137, 12),
}
