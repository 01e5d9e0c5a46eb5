"""Eleven synthetic test listings whose expected results were calculated by hand."""

from __future__ import annotations

_TABLE = """\
url|address|name|online_order|book_table|rate|votes|phone|dish_liked|cuisines|approx_cost|listed_in_type|listed_in_city
u/1|1 Oak St|Alder|Yes|Yes|4.1/5|775|555-01|Dosa, Idli|South Indian|800|Buffet|East
u/2|1 Oak St|Alder|Yes|Yes|4.1/5|775|555-01|Dosa, Idli|South Indian|800|Delivery|West
u/3|2 Elm St, Unit 4|Birch|Yes|No|4.9/5|10|555-02|Naan|North Indian, Chinese|1,200|Buffet|East
u/4|3 Fir St|Cedar|No|Yes|4.5 /5|900|NULL|Noodles|Chinese, North Indian|300|Delivery|East
u/5|4 Ash St|Dogwood| Yes|yes |NEW|0|555-03|NULL|north indian|450|Delivery|West
u/6|5 Bay St|Elder|Yes|No|3.6/5|n/a|Not Available|Dosa|North Indian|NULL|Delivery|West
u/7|6 Yew St|Fig|No|No|3.4/5|40| 555-02|Naan|North Indian, South Indian|250|Delivery|East
u/8|7 Gum St|NULL|YES|No|2.5/5|5||Tea|NULL|100|Cafes|NULL
u/9|8 Box St|Hazel|No|No|-|3|555-04|Tea|Cafe,|150|Cafes|West
U/9|8 Box St|HAZEL |No|No|NULL|7|555-04|Tea|Cafe,|175|NULL|West
u/1|1 Oak St|Alder|Yes|Yes|4.1/5|775|555-01|Dosa, Idli|South Indian|800|Buffet|East
"""
_HEADER, *_ROWS = (line.split("|") for line in _TABLE.splitlines())

EXAMPLE_LISTINGS = [
    {column: value for column, value in zip(_HEADER, row) if value != "NULL"}
    for row in _ROWS
]
