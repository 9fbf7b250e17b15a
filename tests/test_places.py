"""City spellings: case, accents, spaces and an appended state do not split a city."""

from bazaar.plans import places
from bazaar.plans.conform import Mart
from bazaar.sources.raw import RawTables
from bazaar.sources.store import TableStore
from tests.builder import customer, write_source


def test_spellings_of_a_city_share_its_most_frequent_clean_form(spark, tmp_path):
    spellings = ["São Bento", "são  bento ", "sao bento", "SAO BENTO / ST", "são bento"]
    people = [customer(f"c{i}", city=name) for i, name in enumerate(spellings)]
    people += [customer("other", city="sao bento", state="XX"), customer("nowhere", city=None)]
    shops = [dict(seller_id="s", seller_city="sao bento", seller_state="ST", seller_zip_code_prefix="1")]
    source = write_source(spark, {"customers": people, "sellers": shops})
    store = TableStore(spark, str(tmp_path))
    found = {(r.city, r.state): (r.standard_city, r.row_count)
             for r in places.standardize_cities(Mart(RawTables(spark, source)), store).collect()}
    assert {found[name, "ST"][0] for name in spellings} == {"sao bento"}
    assert found["sao bento", "ST"][1] == 2 and found["sao bento", "XX"] == ("sao bento", 1)
    stored = {r.customer_id: r.standard_city for r in store.read("customers").collect()}
    assert stored["nowhere"] is None and stored["c0"] == "sao bento" and len(stored) == len(people)
