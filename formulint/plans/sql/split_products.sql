SELECT
    product_id,
    rating,
    if(('0x' || md5('42:' || product_id)[1:8])::BIGINT / pow(16, 8) < 0.2, 'test', 'train') AS split
FROM modelling_products
