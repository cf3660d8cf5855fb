coalesce(MAP {
    'ka': 'Karnataka', 'mh': 'Maharashtra', 'dl': 'Delhi', 'ncr': 'Delhi', 'new delhi': 'Delhi',
    'hr': 'Haryana', 'ts': 'Telangana', 'tg': 'Telangana', 'tn': 'Tamil Nadu',
    'up': 'Uttar Pradesh', 'wb': 'West Bengal', 'gj': 'Gujarat', 'kl': 'Kerala'
}[@folded($x)], @titled(@scrubbed($x)))
