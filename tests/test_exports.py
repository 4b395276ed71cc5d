from tessellate.plans import exports
from tessellate.sources.tables import TRIPS


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_trip_files_are_read_however_they_are_divided(spark, tmp_path):
    header = ",".join(TRIPS.fieldNames())
    lines = ['1,60,3/1/2021 8:00, "Quoted",5,3/1/2021 8:01,"A, ""B""\nC\r\nD",6,7,Subscriber, 94107 ,x.csv',
             "2,,,,,,,,,,,", '2,"",,,,,,,,,,', "3,x1,trip_id,duration,4,,,5,6,,,y.csv"]
    write(tmp_path / "a/one.csv", "\n".join([header, lines[0], header, *lines[1:], ""]))
    write(tmp_path / "b/p=1/one.csv", "\n".join([header, *lines[:2], ""]))
    write(tmp_path / "b/p=2/two.csv", "\n".join([header, lines[2], header]))
    write(tmp_path / "b/three.csv", lines[3])
    loads = [exports.trip_csv_load(spark, str(tmp_path / name), str(tmp_path / f"out_{name}")) for name in "ab"]
    one, two = (sorted(map(tuple, df.collect()), key=repr) for df in loads)
    assert one == two and loads[0].schema == TRIPS and len(one) == 4
    assert one[0] == (1, 60, "3/1/2021 8:00", ' "Quoted"', 5, "3/1/2021 8:01", 'A, "B"\nC\r\nD', 6, 7, "Subscriber", " 94107 ", "x.csv")
    assert one[1] == one[2] == (2, *[None] * 11)
    assert one[3] == (3, None, "trip_id", "duration", 4, None, None, 5, 6, None, None, "y.csv")


def test_quoted_readings_keep_their_text(spark, tmp_path):
    write(tmp_path / "in/a.csv", '"station_id","bikes_available","docks_available","time"\n"2","7","16","2021/03/01 00:01:09"\n'
                                 '"2","7",""," NA ""x"" "\n"2","7","",""\n')
    got = exports.status_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(2, 7, 16, "2021/03/01 00:01:09"), (2, 7, None, ' NA "x" '), (2, 7, None, None)], key=repr)


def test_profile_equals_plain_comparison(spark, tmp_path):
    columns = {
        "a": ["1", "2", "2", "", "-3"], "b": ["1.0", "2.0", "2.0", "", "-3.0"], "c": ["", "", "", "", ""], "d": ["", "", "", "", ""],
        "e": ["9999999999", "1", "1", "1", "1"], "f": ["0.0", "-0.0", "NaN", "NaN", "Infinity"], "g": ["2", "1", "2", "", "-3"],
        "h": ["0", "0", "NaN", "NaN", "Infinity"], "i": ["9007199254740993", "1", "1", "1", "1"], "j": ["9007199254740992.0", "1.0", "1.0", "1.0", "1.0"],
        "k": ["1E10", "2.5", "1", "1", "1"], "l": ["99999999999999999999", "1", "1", "1", "1"]}
    for part, rows in enumerate((range(0, 3), range(3, 5))):
        write(tmp_path / f"{part}.csv", "\n".join([",".join(columns), *[",".join(v[i] for v in columns.values()) for i in rows], ""]))
    got = exports.survey_csv_profile(spark, str(tmp_path)).orderBy("position").collect()

    def number(text):
        if not text:
            return None
        value = int(text) if text.lstrip("-").isdigit() else float(text)
        return "nan" if value != value else value

    def kind(values):
        found = [v for v in values if v]
        if not found:
            return None
        if all(v.lstrip("-").isdigit() for v in found):
            width = max(abs(int(v)) for v in found)
            return "int" if width < 2**31 else "bigint" if width < 2**63 else "double"
        return "double"

    numbers = {name: [number(v) for v in values] for name, values in columns.items()}
    for at, (r, (name, values)) in enumerate(zip(got, columns.items(), strict=True)):
        first = next((other for other in list(columns)[:at] if numbers[other] == numbers[name]), None)
        assert tuple(r) == (at + 1, name, kind(values), values.count(""), len(set(numbers[name]) - {None}), first)
