FROM @consumer_inventory
