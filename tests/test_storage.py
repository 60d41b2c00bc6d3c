"""Files are written where their address says, or not at all."""

import pytest

from sondeo import storage


@pytest.mark.parametrize("prefix", ["", "file:", "file://", "file://localhost"])
def test_round_trip_through_each_form_of_local_address(scratch, prefix):
    address = f"{prefix}{scratch}/a b/new%20.bin"
    with storage.create(address) as out:
        out.write(b"0123456789")
    assert storage.read_range(address, 3, 4) == b"3456"
    with open(f"{scratch}/a b/new%20.bin", "rb") as file:
        assert file.read() == b"0123456789"


@pytest.mark.parametrize("address", ["relative/path.bin", "nosuch://host/path.bin"])
def test_unknown_places_are_refused(address):
    with pytest.raises(Exception):
        storage.create(address)
