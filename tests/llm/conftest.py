import os

import pytest

#: Made-up rows with what real tables also hold: extra columns whose names the operators use inside.
DOCUMENTS = "doc_id long, text string, id long, batch string, name string, bucket int, label string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with clashing extra columns."""
    def make(rows):
        return spark.createDataFrame([(i, t, 7, "b", "n", 1, None) for i, t in rows], DOCUMENTS)
    return make


def smallest_reached(nodes, links):
    """The smallest node that links reach from each node, by plain search."""
    near = {n: {n} for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in sorted(nodes):
        if n not in out:
            work = [n]
            while work:
                x = work.pop()
                if x not in out:
                    out[x] = n
                    work += near[x]
    return out


@pytest.fixture(scope="session")
def reached():
    return smallest_reached


@pytest.fixture(scope="session")
def data_folder():
    return os.environ["TEST_DATA_DIR"]
