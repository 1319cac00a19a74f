"""Common English apparel terms that should not be treated as typos."""

# Garments and accessories, their parts, colors, materials, patterns and cuts.
APPAREL_TERMS = frozenset("""
    bag band beanie belt beret blazer blouse boot boots boxer bra brief briefs cap cape cardigan
    chinos cloak clog coat dress frock gilet glove gloves gown hat hoodie hose jacket jeans jersey
    jumper leggings mask mitten pants parka polo pump ring robe romper sandal sari sash scarf shawl
    shirt shirts shoe shoes shorts skirt skirts skort slip smock sneaker sock socks stole suit
    sweater tank tee tie tights top tote trousers tunic vest watch wrap

    back button collar cuff heel hood neck pack pocket sleeve sole strap toe waist zip

    beige black blue blush brown coral cream gold green grey ivory khaki lime mint navy olive pine
    pink plum purple red rose rust sage sand silver slate stone tan teal white wine yellow

    canvas cashmere cord cork cotton crepe denim down felt fleece fur hemp knit lace leather linen
    mesh mink nylon plush satin silk suede tweed twill velvet wood wool

    boat check cool crew crop fit flare flat floral heather large light lined long loose maxi men
    midi mini night plaid plain print rain shift short skinny slim small snow soft sport stripe
    swim tall thin tight trail train warm wide women work
    """.split())
