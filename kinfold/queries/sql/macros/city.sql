coalesce(MAP {
    'bangalore': 'Bengaluru', 'banglore': 'Bengaluru', 'blr': 'Bengaluru', 'bombay': 'Mumbai',
    'calcutta': 'Kolkata', 'madras': 'Chennai', 'gurgaon': 'Gurugram', 'ggn': 'Gurugram',
    'poona': 'Pune', 'baroda': 'Vadodara', 'cochin': 'Kochi', 'del': 'Delhi', 'hyd': 'Hyderabad'
}[@folded($x)], @titled(@scrubbed($x)))
