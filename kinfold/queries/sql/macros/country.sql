coalesce(MAP {
    'in': 'India', 'ind': 'India', 'us': 'United States', 'usa': 'United States',
    'gb': 'United Kingdom', 'uk': 'United Kingdom', 'ae': 'United Arab Emirates',
    'uae': 'United Arab Emirates', 'sg': 'Singapore', 'de': 'Germany'
}[@folded($x)], @titled(@scrubbed($x)))
