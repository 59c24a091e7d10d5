import tempfile

from tierhouse.__main__ import main
from tierhouse.sources.store import LayerStore


def test_init_and_refresh_from_the_command_line(spark, data_dir, capsys):
    warehouse = tempfile.mkdtemp(prefix="cli-")
    main(["init", "--raw", f"{data_dir}/sf0.001", "--warehouse", warehouse])
    assert "dwh_create_date" in capsys.readouterr().out
    main(["refresh", "--lines", f"{data_dir}/sf0.001/extract_lines.parquet", "--warehouse", warehouse,
          "--as-of", "2025-01-01 00:00:00"])
    out = capsys.readouterr().out
    assert out.count("success") == 12
    store = LayerStore(spark, warehouse, register=False)
    assert store.read("checks", "check_summary").count() == 16
