SELECT * FROM delivered_allocations
