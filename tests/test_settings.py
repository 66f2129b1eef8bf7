import pytest

from tillroll.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA
from tillroll.settings import (
    Settings,
    SettingsError,
    UnknownDatasetError,
    read_file_layer,
    read_packaged_layer,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_packaged_schemas_match_streaming_schemas():
    settings = Settings.layered(read_packaged_layer("common"))
    assert (settings.schema("orders"), settings.schema("products")) == (
        ORDER_SCHEMA,
        PRODUCT_SCHEMA,
    )


def test_job_settings_override_and_fall_back_to_common_settings():
    settings = Settings.layered(
        read_packaged_layer("common"), read_packaged_layer("promotions")
    )
    assert settings.text("target-file-format") == "orc"
    assert settings.text("source-file-format") == "json"
    assert settings.schema("products") == PRODUCT_SCHEMA
    assert settings.schema("orders").simpleString() == (
        "struct<order_id:string,product_id:string,price:decimal(12,2),"
        "coupon:struct<code:string,percent:int>,tags:array<string>>"
    )


def test_error_names_missing_setting_or_dataset():
    with pytest.raises(SettingsError, match="'target-path'"):
        Settings.layered({}).text("target-path")
    with pytest.raises(UnknownDatasetError, match="'refunds'"):
        Settings.layered(read_packaged_layer("common")).schema("refunds")


@pytest.mark.parametrize("type_name", ["money", "unsigned int", "array<"])
def test_error_names_unknown_column_type(type_name):
    settings = Settings.layered({"datasets": {"orders": {"price": type_name}}})
    with pytest.raises(SettingsError, match=f"'{type_name}' for column 'orders.price'"):
        settings.schema("orders")


@pytest.mark.parametrize("count", [0, "2", True])
def test_count_must_be_positive_integer(count):
    with pytest.raises(SettingsError, match="'files'"):
        Settings.layered({"files": count}).optional_count("files")


def test_error_names_unreadable_file(tmp_path):
    with pytest.raises(SettingsError, match="absent.toml"):
        read_file_layer(str(tmp_path / "absent.toml"))
