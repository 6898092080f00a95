SELECT item, bid, last_circ FROM {{copies_with_last_circ}}
