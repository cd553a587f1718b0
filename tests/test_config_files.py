"""Tests for till config file parsing, compared with ConfigParser. All values are synthetic."""

from configparser import ConfigParser

import pytest

from tests.support import rows_of
from tillbook.schemas import DEVICES_SCHEMA
from tillbook.sources.config_files import SETTINGS, read_config_files

FILES = {
    "pinned.conf": "[api]\nurl = https://r.invalid/?a=b\napi_key =\ndevice_id = till 9\n",
    "Café +1.b.conf": "[query]\r\n# tva = 20\r\nTVA: 5,5  \r\n\r\n[schedule]\r\ntime=02:00",
    "elsewhere.conf": "[schedule]\ntimeout = 5\n[other]\ntime = 01:00\n[status]\nheartbeat = 60\n",
}


def test_parsed_settings_match_configparser(spark, tmp_path):
    expected = []
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
        parser = ConfigParser()
        parser.read_string(text)
        device_id, *settings = (
            parser.get(*key, fallback=None) for key in SETTINGS.values()
        )
        expected.append((device_id or name.removesuffix(".conf"), *settings))

    devices_df = read_config_files(spark, str(tmp_path))

    assert devices_df.columns == DEVICES_SCHEMA.names
    assert rows_of(devices_df) == sorted(expected)


def test_rejects_multiple_files_for_same_device(spark, tmp_path):
    (tmp_path / "a.conf").write_text("[query]\n")
    (tmp_path / "copy.conf").write_text("[api]\ndevice_id = a\n")
    with pytest.raises(ValueError, match="several files"):
        read_config_files(spark, str(tmp_path))
