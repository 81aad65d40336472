import pytest

from proxyledger.cli import main
from proxyledger.functions.clock import DAY_MS
from tests.comparing import collect_sorted
from tests.samples import MIDNIGHT_MS, log_line


def test_load_expire_and_query_end_to_end(spark, tmp_path, capsys):
    log = tmp_path / "access.log"
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "statement")
    log.write_text(f"{log_line(MIDNIGHT_MS)}\n{log_line(MIDNIGHT_MS + DAY_MS)}\n")
    main(["load", "--log", str(log), "--warehouse", warehouse, "--proxy", "3"])
    assert "2 entries read, of which new 2 added" in capsys.readouterr().out

    main(["upkeep", "expire", "--warehouse", warehouse, "--retention-days", "1"])
    main(["retired", "--warehouse", warehouse])
    assert capsys.readouterr().out.count("numproxy=3/day=2024-10-27\n") == 2

    main(["query", "monthly_login_statement", "--data", warehouse, "--output", output])
    assert collect_sorted(spark.read.parquet(output)) == [
        ("2024-10", "ann", 100, 100, 200)
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load", "--log", "/no/such.log"], "no log at"),
        (["upkeep", "compact"], "no warehouse at"),
        (["import-database", "--db-user", ""], "user name"),
    ],
)
def test_invalid_arguments_are_reported_as_usage_errors(
    tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--warehouse", str(tmp_path / "warehouse")])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()
