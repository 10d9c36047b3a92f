"""A record copied hundreds of times and a dominant key still give exact results."""

from fixtures import doc, message, write_folder
from xmlflux.plans import log
from xmlflux.plans import queries as q
from xmlflux.sources.tables import messages


def test_heavy_copies_count_once(spark, tmp_path):
    hot = message("in.a", 0, 7, "HOT", doc("h"))
    rows = [hot] * 400 + [message("in.a", 0, i, "HOT" if i % 2 else f"k{i}", doc(f"d{i}")) for i in range(8, 40)]
    rows += [message("in.a", 0, 40, "HOT", doc("h")), message("in.a", 0, 41, "HOT", doc("h"))]  # resends of it
    folder = write_folder(spark, str(tmp_path), rows)
    published = q.convert_and_route(spark, folder, "t-convert").collect()
    assert len(published) == 1 + 32 + 2
    assert sum(1 for r in published if r.src_offset == 7) == 1
    dump = messages(spark, folder)
    top = log.hot_keys(dump).where("rank = 1").first()
    assert (top.key, top.n) == ("HOT", 1 + 16 + 2)
    assert [(r.first_offset, r.copies) for r in log.producer_resends(dump).collect()] == [(40, 2)]
