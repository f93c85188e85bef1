-- uses: open_slot_containment
SELECT * EXCLUDE (contained) FROM open_slot_containment
WHERE slot_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
