"""Constant codes, labels and key columns used in tables and client deliverables."""

# The two invoice feeds.
ELECTRONIC = "dti"
PAPER = "inv"
FEEDS = (ELECTRONIC, PAPER)

# Product groups in the item master.
BEER = "B"
SOJU = "S"
WHISKY = "W"

# Channel code for sales to bars and restaurants.
ON_PREMISE_CHANNEL = "03"

# Review status of a dictionary row (Korean for "seen" and "not seen"). Anything but UNREVIEWED counts as reviewed.
REVIEWED = "봄"
UNREVIEWED = "안봄"

# Area labels (Korean for "nationwide", "all" and "no address").
NATION = "전국"
WHOLE_AREA = "전체"
NO_ADDRESS = "주소없음"

# A product spelling is keyed by its cleaned name and its size in millilitres.
ITEM_KEY = ["clean_nm", "item_sz"]

SUPPLIER_MONTH = ["wr_dt", "sup_rgno"]
BUYER_MONTH = ["wr_dt", "byr_rgno"]
