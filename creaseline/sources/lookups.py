"""Default lookups for the Indian T20 league. Other competitions must supply their own alias and home city tables."""

# Maps each franchise's canonical name to its former names and alternative spellings.
FRANCHISE_NAMES = {
    "Chennai Super Kings": (),
    "Deccan Chargers": (),
    "Delhi Capitals": ("Delhi Daredevils",),
    "Gujarat Lions": (),
    "Gujarat Titans": (),
    "Kochi Tuskers Kerala": (),
    "Kolkata Knight Riders": (),
    "Lucknow Super Giants": ("Lucknow Supergiants",),
    "Mumbai Indians": (),
    "Pune Warriors": ("Pune Warriors India",),
    "Punjab Kings": ("Kings XI Punjab",),
    "Rajasthan Royals": (),
    "Rising Pune Supergiant": ("Rising Pune Supergiants",),
    "Royal Challengers Bangalore": ("Royal Challengers Bengaluru",),
    "Sunrisers Hyderabad": (),
}

# Home cities of each active franchise.
FRANCHISE_CITIES = {
    "Chennai Super Kings": ("Chennai",),
    "Delhi Capitals": ("Delhi",),
    "Gujarat Titans": ("Ahmedabad",),
    "Kolkata Knight Riders": ("Kolkata",),
    "Lucknow Super Giants": ("Lucknow",),
    "Mumbai Indians": ("Mumbai",),
    "Punjab Kings": ("Mohali", "Chandigarh", "Dharamsala"),
    "Rajasthan Royals": ("Jaipur",),
    "Royal Challengers Bangalore": ("Bengaluru", "Bangalore"),
    "Sunrisers Hyderabad": ("Hyderabad",),
}
