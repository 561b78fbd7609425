"""Graph jobs against brute force on small made-up networks and cascades."""

from collections import defaultdict, deque

from hydrogrid import Case
from hydrogrid.operators import network

BUS_COLS = ("Hidro string, time int, TipoEtapa string, id bigint, BarName string, CMgBar double, "
            "DemBarP double, DemBarE double, PerBarP double, PerBarE double, BarRetP double, "
            "BarRetE double, src_pos bigint")
LINE_COLS = ("id bigint, LinName string, bus_a bigint, bus_b bigint, max_flow_a_b string, "
             "max_flow_b_a string, voltage double, r string, x string, segments int")
GEN_COLS = ("id bigint, CenName string, type string, CVar string, efficiency string, bus_id bigint, "
            "serie_hidro_gen bigint, serie_hidro_ver bigint, min_power string, max_power string, "
            "VembIn string, VembFin string, VembMin string, VembMax string, cotaMinima string")

# Made-up network: a chain 1-2-3-4-5, a triangle 6-7-8 with a parallel line,
# reversed duplicates, a loop on 9, an isolated bus 10 and lines to bus 0.
EDGES = [(1, 2), (2, 3), (4, 3), (4, 5), (6, 7), (7, 8), (8, 6), (7, 6), (9, 9), (11, 0)]
BUSES = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def _case(spark, edges=EDGES, links=()):
    bus = spark.createDataFrame(
        [("S1", 1, "B", b, f"Bus {b}", 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, b) for b in BUSES], BUS_COLS)
    lines = spark.createDataFrame(
        [(i + 1, f"L{i}", a, b, "1", "1", 1.0, "0", "0", 1) for i, (a, b) in enumerate(edges)],
        LINE_COLS)
    gens = spark.createDataFrame(
        [(g, f"G{g}", "Embalse", "1", "1", 1, nxt, 0, "0", "10", None, None, None, None, None)
         for g, nxt in links], GEN_COLS)
    return Case.from_frames(spark, plpbar=bus, linesinfo=lines, centralesinfo=gens)


def _adjacency(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a and b and a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def _bfs(adj, s):
    dist, q = {s: 0}, deque([s])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def test_islands_match_brute_force(spark):
    adj = _adjacency(EDGES)
    buses = set(BUSES) | {b for e in EDGES for b in e if b}
    expected = {}
    for b in buses:
        comp = _bfs(adj, b)
        expected[b] = (min(comp), len(comp))
    got = {r["bus_id"]: (r["island"], r["island_size"])
           for r in network.network_islands(_case(spark)).collect()}
    assert got == expected


def test_hop_distance_matches_bfs(spark):
    got = {r["bus_id"]: r["hops"] for r in network.hop_distance(_case(spark), 1).collect()}
    assert got == _bfs(_adjacency(EDGES), 1)
    assert network.hop_distance(_case(spark), 999).count() == 0


def test_bus_degree_and_parallel_lines(spark):
    case = _case(spark)
    deg = {r["bus_id"]: (r["lines"], r["neighbors"]) for r in network.bus_degree(case).collect()}
    assert deg[3] == (2, 2) and deg[6] == (3, 2) and deg[9] == (1, 0) and deg[10] == (0, 0)
    pairs = {(r["bus_lo"], r["bus_hi"]): list(r["ids"]) for r in network.parallel_lines(case).collect()}
    assert pairs == {(6, 7): [5, 8]}


def _walk(links, start):
    nxt, seen, node, depth = dict(links), {start}, start, 0
    while nxt.get(node):
        node = nxt[node]
        depth += 1
        if node in seen:
            return None, None, seen
        seen.add(node)
    return node, depth, seen


def test_cascades_match_brute_force(spark):
    # Made-up rivers: 1->2->3, 4->2, 5 alone, a cycle 6->7->6 fed by 8, 9 -> unknown plant 99.
    links = [(1, 2), (2, 3), (3, 0), (4, 2), (5, 0), (6, 7), (7, 6), (8, 6), (9, 99)]
    known = {g for g, _ in links}
    clean = [(g, n if n in known else 0) for g, n in links]
    expected = {}
    paths = {g: _walk(clean, g)[2] for g in known}
    for g in known:
        root, depth, _ = _walk(clean, g)
        upstream = sum(1 for u in known if u != g and g in paths[u])
        expected[g] = (root, depth, upstream)
    got = {r["id"]: (r["root"], r["depth"], r["upstream"])
           for r in network.hydro_cascades(_case(spark, links=links)).collect()}
    assert got == expected


def test_reservoir_energy_matches_a_walk_down_the_river(spark):
    # Made-up plants: id, next plant, efficiency, first and last volume. 7 -> 8 -> 9 -> 8 is a circle; 5 has no efficiency.
    plants = [(1, 2, 0.5, 10.0, 4.0), (2, 3, 1.5, None, None), (3, 0, 2.0, 7.0, None), (4, 5, 1.0, 3.0, 3.0), (5, 3, None, None, None),
              (6, 99, 1.0, None, 2.0), (7, 8, 1.0, 5.0, 5.0), (8, 9, 1.0, 5.0, 5.0), (9, 8, 1.0, None, None), *[(k, k + 1, 0.25, 2.0, 2.0) for k in range(20, 57)]]
    text = lambda x: None if x is None else str(x).replace(".", ",")
    rows = [(k, f"G {k}", "Embalse", "1", text(e), 1, nxt, 0, "0", "10", text(a), text(b), "1", None, None) for k, nxt, e, a, b in plants]
    case = Case.from_frames(spark, centralesinfo=spark.createDataFrame(rows, GEN_COLS))
    known, wanted = {p[0]: p for p in plants}, {}
    for k, _, _, first, last in plants:
        path = []
        while k in known and k not in path:
            path.append(k)
            k = known[k][1]
        efficiencies = [known[p][2] for p in path]
        total = None if k in path or None in efficiencies else sum(efficiencies)
        energy = [None if total is None or v is None else (v - 1) * total for v in (first, last)]
        if first is not None or last is not None:
            wanted[path[0]] = (f"G{path[0]}", None if k in path else len(path), total, *energy)
    assert {r.id: tuple(r)[1:] for r in network.reservoir_energy(case).collect()} == wanted
