timezone('UTC', $x)::DATE
