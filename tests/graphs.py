"""Small graphs with hand-checked results, built in code."""

import itertools

KITES = [(a, b) for c in ([1, 2, 3, 4], [5, 6, 7, 8]) for a, b in itertools.permutations(c, 2)] + [(4, 5), (5, 4)]

CATHEDRAL_LINKS = {
    1: [2, 12, 13],
    2: [1, 3, 12, 13],
    3: [2, 4, 14],
    4: [3, 5],
    5: [4, 6, 14],
    6: [5, 7, 8, 15],
    7: [6, 8, 15],
    8: [6, 7, 9, 10, 15],
    9: [8, 14],
    10: [9, 11],
    11: [10, 12, 14],
    12: [1, 2, 11, 13],
    13: [1, 2, 12, 14],
    14: [3, 5, 9, 11, 13, 15],
    15: [6, 7, 8, 14],
}
CATHEDRAL = [(s, d) for s, ds in CATHEDRAL_LINKS.items() for d in ds]


def edges_df(spark, pairs):
    return spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")


def nodes_df(spark, n):
    return spark.createDataFrame([(str(k), chr(64 + k)) for k in range(1, n + 1)], "asin string, title string")
