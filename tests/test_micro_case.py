"""A two-scenario case written as the model's CSV files, checked row by row.

All names and values in these files are made up for the test. The case has a
first-seen order that differs from label order (Sim 2 before Sim 10), a null
measure, a generator on bus 0, a generator missing from one scenario, catalog
endpoints reversed against the results, and catalog names that match nothing.
"""

import json
import os

import pytest

from hydrogrid import Case
from hydrogrid.operators import dimensions, relational, series

FILES = {
    "plpbar.csv": """h,t,k,i,n,c1,c2,c3,c4,c5,c6,c7
Sim  2,  1,B,  1,Alto Norte ,50.5,10,20,0,0,1.5,0
Sim  2,  2,B,  1,Alto Norte ,51.5,11,22,0,0,1.6,0
Sim  2,  1,B,  2,Bajo Sur,60.0,30,60,0,0,2.5,0
Sim  2,  2,B,  2,Bajo Sur,,31,62,0,0,2.6,0
Sim 10,  1,B,  1,Alto Norte ,70.5,12,24,0,0,1.7,0
Sim 10,  2,B,  1,Alto Norte ,71.5,13,26,0,0,1.8,0
Sim 10,  1,B,  2,Bajo Sur,80.0,32,64,0,0,2.7,0
Sim 10,  2,B,  2,Bajo Sur,81.0,33,66,0,0,2.8,0
""",
    "plpcen.csv": """h,t,k,i,n,ty,b,bn,c1,c2,c3,c4,c5,c6,c7,c8,c9
Sim  2,1,B,1,Rio Uno,E,1,Alto Norte,5.0,100.0,0,0,0,0,7.0,0,0
Sim  2,2,B,1,Rio Uno,E,1,Alto Norte,5.5,110.0,0,0,0,0,7.5,0,0
Sim  2,1,B,2,Sol Dos,T,2,Bajo Sur,0.0,40.0,0,0,0,0,9.0,0,0
Sim  2,2,B,2,Sol Dos,T,2,Bajo Sur,0.0,45.0,0,0,0,0,9.5,0,0
Sim  2,1,B,3,Isla Tres,T,0,,1.0,2.0,0,0,0,0,3.0,0,0
Sim  2,2,B,3,Isla Tres,T,0,,1.0,2.5,0,0,0,0,3.0,0,0
Sim 10,1,B,1,Rio Uno,E,1,Alto Norte,6.0,120.0,0,0,0,0,8.0,0,0
Sim 10,2,B,1,Rio Uno,E,1,Alto Norte,6.5,130.0,0,0,0,0,8.5,0,0
""",
    "plplin.csv": """h,t,k,i,n,a,b,c1,c2,c3,c4,c5,c6,c7,c8,c9,c10
Sim  2,1,B,1,Troncal 220,1,2,25.0,0,80.0,0,0,0,0,0,0,0
Sim  2,2,B,1,Troncal 220,1,2,-15.0,0,80.0,0,0,0,0,0,0,0
Sim 10,1,B,1,Troncal 220,1,2,35.0,0,90.0,0,0,0,0,0,0,0
Sim 10,2,B,1,Troncal 220,1,2,30.0,0,90.0,0,0,0,0,0,0,0
""",
    "ubibar.csv": """ID;BARRA;LATITUD;LONGITUD
101;Alto Norte;-33,45;-70,66
103;Sin Datos;-36,8;-73,05
""",
    "centralesinfo.csv": """i;n;ty;cv;ef;b;sg;sv;p0;p1;v0;v1;v2;v3;cota
1;Rio Uno;E;0,5;1,25;1;0;0;0,0;150,5;10,5;11,5;1,0;20,0;700,25
2;Sol Dos;T;9,0;1,0;2;0;0;5,5;50,0;;;;;
""",
    "linesinfo.csv": """i;n;a;b;fab;fba;kv;r;x;seg
1;Troncal 220;2;1;80,5;75,5;220;0,01;0,1;3
""",
    "centrales.csv": """cen_id,cen_name
201,RioUno
202,Sol Dos
203,IslaTres
""",
    "lineas.csv": """lin_id,LinName
301,Troncal220
""",
}


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("micro")
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return Case.from_folder(spark, str(folder), fmt="csv")


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_scenarios_follow_first_appearance(case):
    got = rows(dimensions.scenario_numbers(case).select("hydro", "scenario"), ["scenario"])
    assert got == [("Sim2", 1), ("Sim10", 2)]
    assert dimensions.time_horizon(case).first()["T"] == 2


def test_bus_series(case):
    got = rows(series.bus_series(case), ["scenario", "id", "time"])
    assert got == [
        (1, 1, 1, "AltoNorte", 50.5, 50.5, 20.0, 10.0, 1.5),
        (1, 1, 2, "AltoNorte", 51.5, 51.5, 22.0, 11.0, 1.6),
        (1, 2, 1, "BajoSur", 60.0, 60.0, 60.0, 30.0, 2.5),
        (1, 2, 2, "BajoSur", None, None, 62.0, 31.0, 2.6),
        (2, 1, 1, "AltoNorte", 70.5, 70.5, 24.0, 12.0, 1.7),
        (2, 1, 2, "AltoNorte", 71.5, 71.5, 26.0, 13.0, 1.8),
        (2, 2, 1, "BajoSur", 80.0, 80.0, 64.0, 32.0, 2.7),
        (2, 2, 2, "BajoSur", 81.0, 81.0, 66.0, 33.0, 2.8),
    ]


def test_generator_series_fills_absent_series(case):
    got = rows(series.generator_series(case), ["scenario", "id", "time"])
    assert got == [
        (1, 1, 1, 1, "RioUno", 100.0, 100.0, 7.0, 5.0),
        (1, 1, 2, 1, "RioUno", 110.0, 110.0, 7.5, 5.5),
        (1, 2, 1, 2, "SolDos", 40.0, 40.0, 9.0, 0.0),
        (1, 2, 2, 2, "SolDos", 45.0, 45.0, 9.5, 0.0),
        (2, 1, 1, 1, "RioUno", 120.0, 120.0, 8.0, 6.0),
        (2, 1, 2, 1, "RioUno", 130.0, 130.0, 8.5, 6.5),
        (2, 2, 1, 2, "SolDos", 0.0, 0.0, 0.0, 0.0),
        (2, 2, 2, 2, "SolDos", 0.0, 0.0, 0.0, 0.0),
    ]


def test_line_series_uses_catalog_endpoints(case):
    got = rows(series.line_series(case), ["scenario", "id", "time"])
    assert got == [
        (1, 1, 1, "BajoSur->AltoNorte", 2, 1, 25.0, 25.0, 80.0),
        (1, 1, 2, "BajoSur->AltoNorte", 2, 1, -15.0, -15.0, 80.0),
        (2, 1, 1, "BajoSur->AltoNorte", 2, 1, 35.0, 35.0, 90.0),
        (2, 1, 2, "BajoSur->AltoNorte", 2, 1, 30.0, 30.0, 90.0),
    ]


def test_dynamic_tables_in_order(case):
    assert [tuple(r) for r in relational.bar_dynamic(case).collect()] == [
        (101, "Sim10", 1, 70.5, 24.0, 12.0, 1.7), (101, "Sim10", 2, 71.5, 26.0, 13.0, 1.8),
        (101, "Sim2", 1, 50.5, 20.0, 10.0, 1.5), (101, "Sim2", 2, 51.5, 22.0, 11.0, 1.6)]
    assert [tuple(r) for r in relational.cen_dynamic(case).collect()] == [
        (201, "Sim10", 1, 120.0, 8.0, 6.0), (201, "Sim10", 2, 130.0, 8.5, 6.5),
        (201, "Sim2", 1, 100.0, 7.0, 5.0), (201, "Sim2", 2, 110.0, 7.5, 5.5),
        (203, "Sim2", 1, 2.0, 3.0, 1.0), (203, "Sim2", 2, 2.5, 3.0, 1.0)]
    assert [tuple(r) for r in relational.lin_dynamic(case).collect()] == [
        (301, "Sim10", 1, 35.0, 90.0), (301, "Sim10", 2, 30.0, 90.0),
        (301, "Sim2", 1, 25.0, 80.0), (301, "Sim2", 2, -15.0, 80.0)]


def test_decimal_commas_parse(case):
    loc = rows(case.bus_locations, ["id"])
    assert loc == [(101, "AltoNorte", -33.45, -70.66), (103, "SinDatos", -36.8, -73.05)]
    info = case.generator_info.where("id = 2").first()
    assert info["min_power"] == 5.5 and info["VembIn"] is None


def test_catalog_names_can_be_cleaned(case):
    ids = {r["cen_id"] for r in relational.cen_dynamic(case, clean_catalog_names=True).collect()}
    assert ids == {201, 202, 203}
