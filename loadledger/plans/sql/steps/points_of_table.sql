SELECT * FROM $all_points WHERE split_part(name, ':', 1) = 'prod-checkout-sessions'
